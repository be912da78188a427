"""Gradient boosting under squared error, started from the mean.

Every round fits one regression tree to what the sum so far leaves unexplained, and adds it
shrunk by the step size; the first tree is shrunk like all others. What is left of the labels
is cached after every round, so a round applies only the latest tree.
"""

from __future__ import annotations

import operator
import sys

from pyspark import RDD, Broadcast, StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.ml.trees import Ranges, Tree, TreeSum, best_splits, coded_rows, for_many_jobs, keep_libraries, summed_chunks

# Functions here run inside Python workers; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: After so many rounds, what is left is computed from the labels again, which keeps its lineage short.
LINEAGE_ROUNDS = 25
#: Column with a row's features as an array, for trees that are written as SQL expressions.
FEATURE_ARRAY = "_boosting_features"


def tree_sum(start: float, step: float, trees: list[str]) -> Column:
    """``start`` plus every tree times ``step``, as a fold over an array: a hundred trees side by
    side would exceed the size of a generated method."""
    return F.aggregate(F.array(*map(F.expr, trees)), F.lit(start), lambda total, tree: total + step * tree) if trees else F.lit(start)


def without_trees(residual: Column, step: float, trees: list[str]) -> Column:
    """What a few more trees leave of ``residual``; compiled, unlike a fold."""
    for tree in trees:
        residual = residual - step * F.expr(tree)
    return residual


class MeanStartBoosting(
    Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, HasStepSize, DefaultParamsReadable, DefaultParamsWritable
):
    """Boosted regression trees; every parameter but the columns has its usual meaning in MLlib."""

    maxIter = Param(Params._dummy(), "maxIter", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth of each tree", typeConverter=TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most ranges of a number", typeConverter=TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "fewest rows of a leaf", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=100,
                 maxDepth=3, maxBins=32, minInstancesPerNode=1, stepSize=0.1, seed=42):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=100,
                         maxDepth=3, maxBins=32, minInstancesPerNode=1, stepSize=0.1, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "BoostedTrees":
        features, label = self.getFeaturesCol(), F.col(self.getLabelCol()).cast("double")
        rows = dataset.select(features, label.alias("label"))
        start, count = rows.agg(F.avg("label"), F.count(F.lit(1))).first()
        if start is None:
            raise ValueError("no rows to fit")
        ranges, step = Ranges.of(rows, features, count, self.getOrDefault(self.maxBins)), self.getStepSize()
        coded = coded_rows(rows, features, F.col("label") - start, ranges).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        code = for_many_jobs(coded.context, partition_sums, taken_off)
        trees: list[Tree] = []
        left, before = coded, None
        try:
            for k in range(self.getOrDefault(self.maxIter)):
                if k:
                    before = left
                    source, latest = (coded, trees) if k % LINEAGE_ROUNDS == 0 else (left, trees[-1:])
                    left = without(source, latest, step, code).persist(StorageLevel.MEMORY_AND_DISK_DESER)
                tree = Tree.root(ranges.sizes)
                for _ in range(self.getOrDefault(self.maxDepth)):
                    tree = tree.grown(best_splits(level_sums(left, tree, ranges.sizes, code), ranges, self.getOrDefault(self.minInstancesPerNode)))
                    if before not in (None, coded):  # the pass has read, and so cached, what is left now
                        before.unpersist()
                    before = None
                trees.append(tree)
        finally:
            for held in (before, left, coded):
                if held is not None:
                    held.unpersist()
            code.unpersist()
        return BoostedTrees(featuresCol=features, predictionCol=self.getPredictionCol(), start=start, weight=step,
                            ranges=ranges.to_text(), trees=[t.to_text() for t in trees])


def taken_off(chunk, trees: list[tuple], step: float):
    """The rows ``chunk`` with what ``trees`` leave of their labels."""
    codes, left = chunk
    return codes, left - step * sum(Tree(*tree).predict(codes) for tree in trees)


def partition_sums(chunks, tree: tuple, sizes: list[int]) -> list:
    """``summed_chunks`` of one partition, none if it has no rows."""
    keep_libraries()
    found = summed_chunks(Tree(*tree), sizes, chunks)
    return [] if found is None else [found]


def without(coded: RDD, trees: list[Tree], step: float, code: Broadcast) -> RDD:
    """What ``trees`` leave of the labels."""
    sent = [tree.arrays for tree in trees]
    return coded.map(lambda chunk: code.value[1](chunk, sent, step))


def level_sums(coded: RDD, tree: Tree, sizes: list[int], code: Broadcast):
    """``summed_chunks`` of all rows."""
    sent = tree.arrays
    return coded.mapPartitions(lambda chunks: code.value[0](chunks, sent, sizes)).reduce(operator.add)


class BoostedTrees(TreeSum):
    """The training mean plus all trees, each times the step size."""
