"""Boosted trees against single trees fitted by hand on the same residuals."""

import random
from statistics import median

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

from farelens.ml.boosting import FEATURE_ARRAY, BoostedTrees, MeanStartBoosting, tree_sum, without_trees


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    found = [(float(draw.randint(0, 40)), float(draw.random() < 0.4), draw.random()) for _ in range(600)]
    data = spark.createDataFrame([(a, b, 3 + a / 10 + 2 * b * (a > 20) + c / 5) for a, b, c in found], "a double, b double, label double")
    # The second slot is marked as a category, as one-hot slots are.
    marked = {"ml_attr": {"type": "nominal", "vals": ["no", "yes"], "name": "b"}}
    data = data.withColumn("b", F.col("b").alias("b", metadata=marked))
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(data).select("features", "label").persist()


def test_each_tree_is_shrunk_and_fits_what_is_left(rows):
    mean = rows.agg(F.avg("label")).first()[0]
    by_hand = rows.withColumn("sum", F.lit(mean))
    for rounds in (1, 2, 3):
        left = by_hand.withColumn("left", F.col("label") - F.col("sum"))
        tree = DecisionTreeRegressor(labelCol="left", maxDepth=3, seed=42, predictionCol="tree").fit(left)
        by_hand = tree.transform(left).withColumn("sum", F.col("sum") + 0.1 * F.col("tree")).drop("tree", "left")
        model = MeanStartBoosting(maxIter=rounds).fit(rows)
        gap = model.transform(by_hand).agg(F.max(F.abs(F.col("prediction") - F.col("sum")))).first()[0]
        assert len(model.getOrDefault(model.trees)) == rounds and gap < 1e-9


def test_error_falls_beyond_the_cached_rounds_and_the_model_reloads(rows, tmp_path):
    error = F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))
    few, many = (MeanStartBoosting(maxIter=n).fit(rows) for n in (8, 24))
    assert many.transform(rows).agg(error).first()[0] < 0.5 * few.transform(rows).agg(error).first()[0]
    many.save(str(tmp_path / "model"))
    again = BoostedTrees.load(str(tmp_path / "model"))
    assert again.transform(rows).collect() == many.transform(rows).collect()


def test_equal_labels_and_no_rows(rows):
    flat = rows.withColumn("label", F.lit(2.5))
    assert {r[0] for r in MeanStartBoosting(maxIter=2).fit(flat).transform(flat).select("prediction").collect()} == {2.5}
    with pytest.raises(ValueError):
        MeanStartBoosting().fit(rows.limit(0))


def test_taking_the_latest_trees_off_equals_the_fold(rows):
    trees = [f"IF({FEATURE_ARRAY}[0] <= {k}.5D, {k}.0D, -1.5D)" for k in range(5)]
    data = rows.withColumn(FEATURE_ARRAY, vector_to_array("features"))
    left = data.select(without_trees(F.col("label"), 0.1, trees).alias("a"), (F.col("label") - tree_sum(0.0, 0.1, trees)).alias("b"))
    assert left.where(F.abs(F.col("a") - F.col("b")) > 1e-12).count() == 0


def test_jobs_do_not_carry_the_code_of_every_pass(rows, monkeypatch):
    sent, dumps = [], CloudPickleSerializer.dumps

    def noted(self, command):
        sent.append(dumps(self, command))
        return sent[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", noted)
    MeanStartBoosting(maxIter=5).fit(rows)
    assert len(sent) >= 15 and median(map(len, sent)) < 6000
