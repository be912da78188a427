"""Bagged regression trees: each is grown on a bootstrap sample of all rows, and their mean predicts."""

from __future__ import annotations

import math
import sys
import zlib
from itertools import islice

import numpy as np
from pyspark import StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.ml.trees import Ranges, Tree, TreeSum, best_splits, coded_rows, summed_chunks

# Functions here run inside Python workers; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Chunks of rows that are summed together: deep trees have large tables of sums, which are then added up less often.
CHUNKS_AT_ONCE = 8
#: How often a row is drawn, by a random number of 16 bits: Poisson with mean 1.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]) * 65536, np.arange(65536), side="right").astype(float)


class BaggedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """A forest whose trees look at all features for each split.

    Samples go by the features of a chunk of rows and the position in it, so equal layouts give equal forests.
    """

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth of each tree", typeConverter=TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most ranges of a number", typeConverter=TypeConverters.toInt)
    maxMemoryInMB = Param(Params._dummy(), "maxMemoryInMB", "memory for split statistics", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", numTrees=100,
                 maxDepth=12, maxBins=32, seed=42, maxMemoryInMB=256):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", numTrees=100,
                         maxDepth=12, maxBins=32, seed=42, maxMemoryInMB=256)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "Forest":
        features, label = self.getFeaturesCol(), F.col(self.getLabelCol()).cast("double")
        rows = dataset.select(features, label.alias("label"))
        start, count = rows.agg(F.avg("label"), F.count(F.lit(1))).first()
        if start is None:
            raise ValueError("no rows to fit")
        ranges = Ranges.of(rows, features, count, self.getOrDefault(self.maxBins))
        depth, trees = self.getOrDefault(self.maxDepth), self.getOrDefault(self.numTrees)
        table_mb = 2 ** (depth - 1) * sum(ranges.sizes) * 16 / 2**20
        at_once = max(1, min(trees, int(self.getOrDefault(self.maxMemoryInMB) / table_mb)))
        coded = coded_rows(rows, features, F.col("label") - start, ranges).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            grown = [t for k in range(0, trees, at_once)
                     for t in grow_together(coded, ranges, range(k, min(k + at_once, trees)), depth, self.getSeed())]
        finally:
            coded.unpersist()
        return Forest(featuresCol=features, predictionCol=self.getPredictionCol(), start=start, weight=1 / trees,
                      ranges=ranges.to_text(), trees=[t.to_text() for t in grown])


def bootstrap(chunks, seed: int, tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows that ``tree`` draws from ``chunks``, and how often it draws each."""
    parts = []
    for codes, labels, chunk in chunks:
        times = DRAWS.take(np.random.default_rng([seed, tree, chunk]).integers(0, 65536, len(labels), np.uint16))
        drawn = np.flatnonzero(times > 0)
        parts.append((codes.take(drawn, 1), labels.take(drawn), times.take(drawn)))
    return tuple(np.concatenate(part, axis=-1) for part in zip(*parts))


def grow_together(coded, ranges: Ranges, numbers: range, depth: int, seed: int) -> list[Tree]:
    """The trees ``numbers``, one level of all of them in each pass. Splits are chosen where the
    sums of a tree come together, so only splits reach the driver."""
    trees = {k: Tree.root(ranges.sizes) for k in numbers}
    parts = min(len(trees), coded.context.defaultParallelism)
    for _ in range(depth):
        def sums(chunks, trees=trees):
            totals = {}
            while several := [(codes, labels, zlib.crc32(codes.astype(np.uint16))) for codes, labels in islice(chunks, CHUNKS_AT_ONCE)]:
                for k, tree in trees.items():
                    found = summed_chunks(tree, ranges.sizes, [bootstrap(several, seed, k)])
                    if k in totals:
                        totals[k] += found
                    else:
                        totals[k] = found
            return totals.items()

        level = coded.mapPartitions(sums).reduceByKey(np.add, parts).mapValues(lambda s: best_splits(s, ranges)).collectAsMap()
        trees = {k: tree.grown(level[k]) for k, tree in trees.items()}
    return list(trees.values())


class Forest(TreeSum):
    """The mean of all trees."""
