"""From raw documents to packed training sequences, stage by stage.

Every stage works on all documents that the one before kept. It is written as Parquet to
the cluster's shared folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.decontamination import without_passages
from farelens.llm.exact_dedup import deduplicate
from farelens.llm.near_dedup import near_duplicates
from farelens.llm.packing import pack
from farelens.llm.tables import filed, located, stored
from farelens.llm.toxicity import TOXIC_AT, train_on_folder


def _only(docs: DataFrame, staying: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``staying`` names by where they are stored.

    All columns travel in one, so none of them can clash with those of the place.
    """
    rows = located(docs, F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
    return rows.join(staying.select("file", "row").hint("shuffle_hash"), ["file", "row"]).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7; null and empty texts stay, repeated rows share their fate."""
    model = train_on_folder(docs, data_dir)
    return docs.where(model.column(F.col("text")) < TOXIC_AT)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts, the one with the largest id; null texts count as empty."""
    docs = filed(docs)
    return _only(docs, deduplicate(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id; texts without words stay."""
    docs = filed(docs)
    return _only(docs, near_duplicates(docs).where("stays"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage; null texts stay, and all do when the benchmark is empty."""
    return without_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of all texts; an empty table gives none."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
