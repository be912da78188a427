"""Impurity importances of a forest by encoded slot, where its trees split whole categories."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def slot_importances(spark: SparkSession, forest, blocks: list[list[str]], location: str) -> DataFrame:
    """feature and importance of every slot named in ``blocks``; the importances sum to 1.

    ``blocks`` names the slots behind each input of the forest. A split by categories credits
    those on the side that has fewer, in equal parts: one category against all others gets all
    the gain, like a split on its indicator. Each tree counts the same. ``location`` is a new
    folder, where the table is kept.
    """
    ranges, trees = forest.parts()
    shares = [np.zeros(len(block)) for block in blocks]
    for tree in trees:
        total = tree.gain.sum()
        for node in np.flatnonzero(tree.gain):
            feature = tree.feature[node]
            share = shares[feature]
            right = tree.right[node, : len(share)] if ranges.nominal[feature] else np.zeros(1, bool)
            credited = right if 0 < right.sum() < len(right) - right.sum() else ~right
            share[credited] += tree.gain[node] / total / credited.sum()
    everything = sum(share.sum() for share in shares) or 1.0
    rows = [(name, float(v / everything)) for block, share in zip(blocks, shares) for name, v in zip(block, share)]
    spark.createDataFrame(rows, "feature string, importance double").write.parquet(location)
    return spark.read.parquet(location)
