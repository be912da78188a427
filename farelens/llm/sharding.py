"""Sharding by histogram sort: equal bytes in every shard after one exchange.

Documents are ordered by a hash of their text, so each shard is a shuffled mix and equal
texts are neighbours. The cuts between shards are found by counting, exactly and across
all partitions, the bytes below candidate keys, and probing again between the two nearest
candidates until a cut is within tolerance. Then rows move once, each to its range.

A group of equal texts stays in one shard unless it is larger than both the largest text
and ``TOLERANCE`` of a shard; larger groups are cut between their rows. Every shard is
made of several ranges, so no task holds a whole shard.

Defined cases: a null text has no bytes and the checksum of an empty text; repeated rows
are placed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import located, stored

#: Bytes that each row takes besides its text.
ROW_BYTES = 8
#: A cut may miss its place by this share of a shard.
TOLERANCE = 0.002
#: Candidate keys counted in one pass.
PROBES = 4096
RANGE_BYTES = 128 << 20
LEAST_RANGES = 8

#: Keys are pairs of 64-bit numbers, text hash first; a pair is handled as one number.
GROUP = 1 << 64


@dataclass(frozen=True)
class Probe:
    """A key with the bytes and rows of all smaller keys."""

    key: int
    size: int
    rows: int


def _keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs of signed hashes as 16-byte strings in the same order."""
    pairs = np.stack([first, second], axis=1).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(pairs.astype(">u8")).view("S16").ravel()


def _probes(keys: list[int]) -> np.ndarray:
    return np.frombuffer(b"".join(k.to_bytes(16, "big") for k in keys), "S16")


def count_below(rows: DataFrame, keys: list[int]) -> list[Probe]:
    """The exact bytes and rows below each of the ascending ``keys``, in one pass."""

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes, size, n = _probes(keys), np.zeros(len(keys) + 1, np.int64), np.zeros(len(keys) + 1, np.int64)
        for b in batches:
            at = np.searchsorted(probes, _keys(b["text_hash"].to_numpy(), b["row_hash"].to_numpy()), side="right")
            np.add.at(size, at, b["size"].to_numpy())
            np.add.at(n, at, 1)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(size[at]), pa.array(n[at])], names=["at", "size", "n"])

    found = rows.select("text_hash", "row_hash", "size").mapInArrow(histogram, "at long, size long, n long")
    below = np.zeros((len(keys) + 1, 2), np.int64)
    for r in found.groupBy("at").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect():
        below[r["at"]] = r["size"], r["n"]
    below = below.cumsum(axis=0)
    return [Probe(k, int(size), int(n)) for k, (size, n) in zip(keys, below)]


def find_cuts(rows: DataFrame, ranges: int, slack: int, group_slack: int) -> list[Probe]:
    """The cuts between ``ranges`` of equal bytes, from 0 to the end of the key space.

    A cut may miss its place by ``slack`` bytes, or by ``group_slack`` where it would
    otherwise part equal texts.
    """
    all_rows = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    start, end = Probe(0, 0, 0), Probe(GROUP * GROUP - 1, *all_rows)
    goals = [end.size * k // ranges for k in range(1, ranges)]
    spans = {k: (start, end) for k in range(len(goals))}
    cuts: dict[int, Probe] = {}
    while spans:
        each = max(2, PROBES // len(spans))
        keys: set[int] = set()
        for low, high in spans.values():
            unit = GROUP if high.key // GROUP > low.key // GROUP + 1 else 1
            step = max(unit, -(-(high.key - low.key) // (each + 1)) // unit * unit)
            first = (low.key // unit + 1) * unit
            keys.update(range(first, high.key, step))
        seen = sorted({start, end, *count_below(rows, sorted(keys)), *(p for s in spans.values() for p in s)}, key=lambda p: p.key)
        at = np.array([p.size for p in seen])
        for k, (low, high) in list(spans.items()):
            after = max(1, int(np.searchsorted(at, goals[k], side="left")))
            low, high = max(low, seen[after - 1], key=lambda p: p.key), min(high, seen[after], key=lambda p: p.key)
            near = min(low, high, key=lambda p: abs(p.size - goals[k]))
            one_text = high.key <= (low.key // GROUP + 1) * GROUP
            room = group_slack if one_text else slack
            if abs(near.size - goals[k]) <= room or high.rows - low.rows <= 1 or high.key - low.key <= 1:
                cuts[k] = near
                del spans[k]
            else:
                spans[k] = low, high
    return [start, *sorted(cuts.values(), key=lambda p: p.key), end]


def shard(docs: DataFrame, shards: int, *columns: str) -> DataFrame:
    """``columns`` of every row plus ``size, text_crc32, shard, slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = located(docs, *dict.fromkeys(["text", *columns])).withColumns({
        "text_hash": F.xxhash64(text),
        "row_hash": F.xxhash64("file", "row"),
        "size": F.octet_length(text).cast("long") + ROW_BYTES,
        "text_crc32": F.crc32(text),
    })
    keys = stored(rows.select("text_hash", "row_hash", "size"), "shard-keys")
    total, largest = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    per_shard = max(LEAST_RANGES, -(-total // (shards * RANGE_BYTES)))
    if total:
        slack = int(TOLERANCE * total / shards)
        cuts = find_cuts(keys, shards * per_shard, slack, max(slack, largest // 2))
    else:
        cuts = [Probe(0, 0, 0)] * (shards * per_shard + 1)
    inner = [p.key for p in cuts[1:-1]]
    before = [cuts[k].rows - cuts[k - k % per_shard].rows for k in range(shards * per_shard)]

    @F.pandas_udf("int")
    def range_of(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(_probes(inner), _keys(first.to_numpy(), second.to_numpy()), side="right"))

    placed = rows.withColumn("range", range_of("text_hash", "row_hash"))
    order = "row_number() OVER (PARTITION BY range ORDER BY text_hash, row_hash)"
    return placed.select(
        *columns,
        "size",
        "text_crc32",
        (F.col("range") / per_shard).cast("int").alias("shard"),
        (F.expr(order) - 1 + F.element_at(F.lit(before), F.col("range") + 1)).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over 24 training shards of near equal bytes."""
    placed = shard(spark.read.parquet(f"{data_dir}/documents.parquet"), 24, "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
