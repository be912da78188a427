"""Stored intermediate tables, stable row keys, and lookups that survive hot keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.workspace import shared_root

#: A key with more than one in this many rows is hot; so there are fewer hot keys than this.
HOT_SHARE = 1000

BLOOM = "spark.sql.optimizer.runtime.bloomFilter"
#: Large rows without a partner in a join are dropped by Bloom filters of at most 8 MB before the
#: exchange. A filter that fills up lets more rows pass; the join's result is the same.
FILTER_EARLY = {
    f"{BLOOM}.enabled": "true",
    f"{BLOOM}.applicationSideScanSizeThreshold": "0",
    f"{BLOOM}.creationSideThreshold": "1PB",
    f"{BLOOM}.expectedNumItems": "4000000",
    f"{BLOOM}.numBits": "67108864",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run the jobs inside with these session settings."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder name below the cluster's shared folder."""
    return f"{shared_root(spark)}/farelens/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back; cuts lineage, survives lost executors."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filed(docs: DataFrame) -> DataFrame:
    """``docs`` if it comes straight from files, else written to the shared folder and read again.

    All that is located in the result then agrees on where its rows are.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return stored(docs, "rows")


def located(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` plus ``file`` and ``row``: where each row is stored, the same in every scan.

    Repeated rows and rows without an id still differ in it. A frame that does not
    come straight from files is written to the shared folder first.
    """
    docs = filed(docs)
    meta = docs.metadataColumn("_metadata")
    return docs.select(*columns, F.xxhash64(meta["file_path"]).alias("file"), meta["row_index"].alias("row"))


def hot_lookup(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with one-row-per-key ``groups``, whatever share one key has.

    Keys with more than a thousandth of all rows number under a thousand, so those are
    broadcast; the rows of all other keys meet their group by a shuffle, which no hot row joins.
    """
    hot = groups.where(F.col(size) > total / HOT_SHARE)
    cold = groups.where(F.col(size) <= total / HOT_SHARE)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(cold, key))
