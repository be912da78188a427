"""Deterministic split on a hash of the offer id: five folds, one of them held out.

``randomSplit`` depends on partitioning and row order; a hash of the key does not,
so every run, every partitioning and every copy of an offer agree on its side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.price import split_bucket, split_side

SPLIT_SEED = 42
TEST_PERCENT = 20
FOLDS = 100 // TEST_PERCENT
#: Training rows of one partition: few at first, for many cores, and more once there are
#: ``LAYOUT_PARTITIONS``. Every partition sends statistics of all tree nodes, so they are kept few.
LAYOUT_ROWS, LAYOUT_PARTITIONS, LAYOUT_MOST_ROWS = 100_000, 24, 1_000_000


def with_split(df: DataFrame, key: str = "flight_id", seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT,
               fold: int = 0) -> DataFrame:
    """Add ``bucket`` (0-99) and ``split`` ('train' or 'test').

    The test side is the ``fold``-th range of ``test_percent`` buckets.
    """
    bucketed = df.withColumn("bucket", split_bucket(key, seed))
    from_fold = F.pmod(F.col("bucket") - fold * test_percent, F.lit(100)) if fold else "bucket"
    return bucketed.withColumn("split", split_side(from_fold, test_percent))


def train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def test_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "test")


def fixed_layout(rows: DataFrame, count: int, key: str = "flight_id") -> DataFrame:
    """``rows`` in the same partitions and order, whatever the files and the number of cores.

    Forests draw their samples by partition and position, so only a fixed layout gives the
    same trees on every cluster. Copies of an offer are equal, so their order is no matter.
    """
    partitions = max(8, min(LAYOUT_PARTITIONS, -(-count // LAYOUT_ROWS)), -(-count // LAYOUT_MOST_ROWS))
    return rows.repartition(partitions, key).sortWithinPartitions(key)
