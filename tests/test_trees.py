"""Sums by range against plain counting; splits against a look at every set of categories."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from farelens.ml.forest import BaggedTrees
from farelens.ml.trees import Ranges, Tree, best_splits, range_sums

SIZES = [3, 5, 200, 4, 6]


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    codes = np.array([draw.integers(0, s, 900) for s in SIZES], np.uint16)
    return codes, codes[1] % 2 + codes[2] / 100 + draw.normal(size=900), draw.integers(0, 3, 900).astype(float)


def test_sums_and_splits_of_two_levels(rows):
    codes, labels, weights = rows
    ranges = Ranges([None, None, np.arange(199.0), None, None], SIZES)
    tree = Tree.root(SIZES)
    for _ in range(2):
        at, nodes = tree.reached(codes), len(tree.value)
        plain = [np.zeros((2, nodes, s)) for s in SIZES]
        for i in range(900):
            for f in range(len(SIZES)):
                plain[f][:, at[i], codes[f, i]] += weights[i], weights[i] * labels[i]
        sums = range_sums(tree, SIZES, codes, labels, weights)
        assert np.allclose(sums, np.concatenate([p.reshape(2, -1) for p in plain], axis=1))
        level = best_splits(sums, ranges)
        for node in range(nodes):
            best = 0.0
            for f, size in enumerate(SIZES):
                n, s = plain[f][:, node]
                lefts = [range(k) for k in range(1, size)] if f == 2 else [c for k in range(1, size) for c in combinations(range(size), k)]
                for left in map(list, lefts):
                    a, b = n[left].sum(), s[left].sum()
                    if 0 < a < n.sum():
                        best = max(best, b**2 / a + (s.sum() - b) ** 2 / (n.sum() - a) - s.sum() ** 2 / n.sum())
            assert level.gain[node] == pytest.approx(best, rel=1e-5)
        tree = tree.grown(level)
    again = Tree.from_text(tree.to_text())
    assert (again.predict(codes) == tree.predict(codes)).all()


def test_rows_reach_the_node_that_every_split_sends_them_to():
    draw = np.random.default_rng(6)
    for depth, kind in ((0, np.uint8), (3, np.uint8), (6, np.uint16), (9, np.uint8)):
        nodes = 2**depth - 1
        tree = Tree(draw.integers(0, 5, nodes), draw.random((nodes, 200)) < 0.5, np.ones(nodes), np.arange(2.0**depth))
        codes = np.array([draw.integers(0, s, 300) for s in SIZES], kind)
        at = [0] * 300
        for level in range(depth):
            for i in range(300):
                node = 2**level - 1 + at[i]
                at[i] = 2 * at[i] + int(tree.right[node, codes[tree.feature[node], i]])
        assert tree.reached(codes).tolist() == at == tree.predict(codes).tolist()
    assert tree.strides is tree.strides  # looked up again for every batch of rows, so it is made once


def test_few_jobs_grow_a_forest(spark):
    data = spark.range(500).select(array_to_vector(F.array(F.col("id") % 50, F.col("id") % 7)).alias("features"), (F.col("id") % 7).alias("label"))
    context = spark.sparkContext
    context.setJobGroup("forest", "")
    model = BaggedTrees(numTrees=40, maxDepth=4).fit(data)
    jobs = len(context.statusTracker().getJobIdsForGroup("forest"))
    context.setJobGroup("", "")
    assert len(model.getOrDefault(model.trees)) == 40 and jobs < 15
    assert model.transform(data).where(F.abs(F.col("prediction") - F.col("label")) > 0.2).count() == 0
