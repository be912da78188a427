"""Exact deduplication with streaming state kept on disk.

Documents are announced in a narrow log of digests, which a Structured Streaming query
folds into keyed state in RocksDB. The state never expires: for each digest it keeps
the document that stays (the largest id), where its content is stored, and the number
of documents. Digests that were hit again are then checked on the full bytes of their
texts; texts that share a digest but differ are grouped by the text itself.

Defined cases: a null text is an empty text; rows without an id stay only when no row of
their group has one; of rows that repeat id and text, one stays. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import FILTER_EARLY, hot_lookup, located, scratch, settings, stored

STATE = "spark.sql.streaming.stateStore"
#: State lives in RocksDB: memory is bounded, batches add to a change log, files take only the room they fill.
STATE_SETTINGS = {
    f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE}.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def digest_state(spark: SparkSession, log: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Fold all new files of the digest log into the state; return the state as a table.

    Calling it again after more files were added to ``log`` carries on from the same
    ``checkpoint``, so a later delivery is deduplicated against all earlier ones.
    """
    with settings(spark, STATE_SETTINGS):
        announced = (
            spark.readStream.schema("doc_id long, digest string, file long, row long")
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(log)
        )
        state = announced.groupBy("digest").agg(
            F.max(F.struct("doc_id", "file", "row")).alias("keeper"), F.count(F.lit(1)).alias("n")
        )
        query = (
            state.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return (
        spark.read.format("statestore")
        .load(checkpoint)
        .select("key.digest", F.col("value.max").alias("keeper"), F.col("value.count").alias("group_size"))
    )


def deduplicate(docs: DataFrame, digest=sha256) -> DataFrame:
    """One row per document: ``doc_id, file, row, keep_id, group_size, kept, digest``.

    ``file`` and ``row`` tell where the document is stored. ``digest`` makes a string
    from the text column.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = located(docs, "doc_id", "text").select("doc_id", text.alias("text"), digest(text).alias("digest"), "file", "row")
    log = scratch(spark, "digests")
    rows.select(F.col("doc_id").cast("long"), "digest", "file", "row").write.parquet(log)
    announced = spark.read.schema("doc_id long, digest string, file long, row long").parquet(log)
    total = announced.count()
    if not total:
        return _decide(announced.withColumns({"keeper": F.struct("doc_id", "file", "row"), "group_size": F.lit(1).cast("long")}))
    groups = stored(digest_state(spark, log, scratch(spark, "digest-state")), "digest-groups")

    hits = groups.where("group_size > 1").select("digest", "group_size")
    with settings(spark, FILTER_EARLY):
        differing = stored(_differing(rows, hits, total), "digest-collisions")
    decided = hot_lookup(announced, groups, "digest", "group_size", total)
    if differing.isEmpty():
        return _decide(decided)
    shared = rows.join(differing, "digest")
    by_text = shared.groupBy("digest", "text").agg(
        F.max(F.struct("doc_id", "file", "row")).alias("keeper"), F.count(F.lit(1)).alias("group_size")
    )
    again = shared.join(by_text, ["digest", "text"]).select(decided.columns)
    return _decide(decided.join(differing, "digest", "left_anti").unionByName(again))


def _differing(rows: DataFrame, hits: DataFrame, total: int) -> DataFrame:
    """Digests whose documents do not all have the same bytes.

    All texts of a group are equal when the smallest and the largest are. Both combine
    before the shuffle, so a group of any size moves one pair of texts per task.
    """
    found = hot_lookup(rows.select("digest", "text"), hits, "digest", "group_size", total)
    ends = found.groupBy("digest").agg(F.min("text").alias("first"), F.max("text").alias("last"))
    return ends.where(F.col("first") != F.col("last")).select("digest")


def _decide(rows: DataFrame) -> DataFrame:
    at = F.struct("file", "row") == F.struct("keeper.file", "keeper.row")
    return rows.select(
        "doc_id", "file", "row", F.col("keeper.doc_id").alias("keep_id"), "group_size", at.alias("kept"), "digest"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which one of each group stays."""
    found = deduplicate(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


#: The same result stated over the whole table.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
