"""Near-duplicate detection: MinHash bands, sequential Bayesian pruning, exact check.

1. One scan sketches every text: a fingerprint of its shingle set, a MinHash signature
   and the keys of its signature bands. Texts with the same set form one class, which
   one row stands for from here on.
2. Classes that share a band key may be similar. Their connected groups bound the
   search: a link outside a group would need to miss every band, which has a chance of
   2 in 100,000 at the threshold.
3. The texts of each group meet in blocks of bounded size. Signatures are compared batch
   by batch, and a pair is dropped once the posterior chance that it reaches the
   threshold is below ``MISS``. Survivors are confirmed on their full shingle sets, most
   similar first, leaving out pairs that confirmed links already connect.
4. Confirmed links give the components.

Groups larger than a block are split into parts, and each pair of parts meets in a block
of its own, so every candidate pair is compared whatever the size of its group.

Defined cases: null and blank texts have no shingles and link with nothing; repeated rows
share a component; rows without an id take the component of their group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.components import components
from farelens.llm.tables import hot_lookup, located, stored
from farelens.llm.words import column_shingles, mix

BANDS, ROWS = 28, 7
HASHES = BANDS * ROWS
#: Chance of dropping a pair that reaches the threshold, for each look at its signature.
MISS = 1e-6
#: Hashes compared at each look.
LOOK = 28
#: Texts and shingles that meet in one block.
BLOCK_TEXTS, BLOCK_SHINGLES = 400, 2_000_000

_random = np.random.default_rng(7)
_FLIP = _random.integers(0, 2**32, (HASHES, 1), dtype=np.uint32)
_TURN = _random.integers(0, 2**31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SKETCH = "doc_id long, file long, row long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of each hash function over a shingle set."""
    low, least = shingles.astype(np.uint32), np.full(HASHES, 2**32 - 1, np.uint32)
    for k in range(0, len(low), 1024):
        np.minimum(least, ((low[None, k : k + 1024] ^ _FLIP) * _TURN).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; keys of different bands never mean the same."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, a, b, signatures, bands = [], [], [], [], []
        for s in column_shingles(batch["text"]):
            n.append(len(s))
            a.append(s.sum(dtype=np.uint64))
            b.append(mix(s).sum(dtype=np.uint64))
            least = signature(s)
            signatures.append(least.astype(np.uint8).tobytes())
            bands.append(band_keys(least).view(np.int64) if len(s) else np.empty(0, np.int64))
        at = np.concatenate([[0], np.cumsum([len(x) for x in bands])]).astype(np.int32)
        keys = pa.ListArray.from_arrays(at, np.concatenate([np.empty(0, np.int64), *bands]))
        sets = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["file"], batch["row"], pa.array(n, pa.int64()), *sets, pa.array(signatures, pa.binary()), keys],
            names=["doc_id", "file", "row", "n_shingles", "set_a", "set_b", "signature", "bands"],
        )


@lru_cache
def least_matches(threshold: float) -> list[int]:
    """After each look, the fewest matching hashes with which a pair stays in the race.

    With a flat prior over the similarity s, and a chance of s + (1 - s) / 256 that the
    kept bytes of two hashes agree, the posterior is summed over a grid.
    """
    s = (np.arange(2000) + 0.5) / 2000
    agree = np.log(s + (1 - s) / 256), np.log((1 - s) * 255 / 256)
    found = []
    for seen in range(LOOK, HASHES + 1, LOOK):
        for matches in range(seen + 1):
            density = matches * agree[0] + (seen - matches) * agree[1]
            density = np.exp(density - density.max())
            if density[s >= threshold].sum() >= MISS * density.sum():
                found.append(matches)
                break
    return found


def likely_pairs(signatures: np.ndarray, part: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int]]:
    """``matches, i, j`` of the pairs that stay in the race to the end.

    Where the texts come from two parts, only pairs across the parts are compared.
    """
    across = part.min() != part.max()
    for i in range(len(signatures) - 1):
        j = np.arange(i + 1, len(signatures))
        j = j[part[j] != part[i]] if across else j
        matches = np.zeros(len(j), np.int64)
        for look, least in enumerate(least_matches(threshold)):
            at = slice(look * LOOK, (look + 1) * LOOK)
            matches += (signatures[j, at] == signatures[i, at]).sum(axis=1)
            j, matches = j[matches >= least], matches[matches >= least]
            if not len(j):
                break
        yield from zip(matches.tolist(), [i] * len(j), j.tolist())


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirm(percent: int):
    def links(block: pa.Table) -> pa.Table:
        ids, part = block["node"].to_numpy(), block["part"].to_numpy()
        signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        sets = list(column_shingles(block["text"].combine_chunks()))
        root = list(range(len(ids)))

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        found = []
        for _, i, j in sorted(likely_pairs(signatures, part, percent / 100), reverse=True):
            if top(i) != top(j) and similar(sets[i], sets[j], percent):
                root[top(i)] = top(j)
                found.append((ids[i], ids[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id, file, row, n_shingles, component_id, kept, stays``.

    ``component_id`` is the smallest id in reach over links of at least ``percent``
    similarity. ``stays`` marks one row of each component, also where ids repeat.
    """
    rows = located(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    sketches = stored(rows.mapInArrow(_sketch, SKETCH).withColumn("node", F.monotonically_increasing_id()), "sketches")
    total = sketches.count()
    full = sketches.where("n_shingles > 0")
    classes = full.groupBy("set_a", "set_b").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n"))
    classes = stored(classes, "classes")
    nodes = full.join(classes.select("node"), "node", "left_semi")

    banded = nodes.select("node", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = hot_lookup(banded, stored(buckets, "buckets"), "key", "n", total)
    groups = components(near.select(F.col("node").alias("a"), F.col("low").alias("b")))
    links = _links(rows, nodes, groups, percent, total)
    return _label(sketches, classes, components(links), total)


def _links(rows: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int, total: int) -> DataFrame:
    members = groups.join(nodes.select("node", "file", "row", "n_shingles", "signature"), "node")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES))
    sizes = stored(sizes.select("component", "n", parts.cast("int").alias("parts")), "group-sizes")
    placed = hot_lookup(members, sizes, "component", "n", total)
    # Every part meets each part of its group, itself included, in one block.
    placed = placed.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    placed = placed.select("file", "row", "node", "signature", "component", "part", "parts")
    texts = rows.select("file", "row", "text").join(placed.hint("shuffle_hash"), ["file", "row"])
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    met = texts.select("node", "signature", "text", "component", "part", other)
    met = met.withColumns({"p": F.least("part", "other"), "q": F.greatest("part", "other")}).drop("other")
    return met.groupBy("component", "p", "q").applyInArrow(_confirm(percent), "a long, b long")


def _label(sketches: DataFrame, classes: DataFrame, linked: DataFrame, total: int) -> DataFrame:
    of = classes.join(linked, "node", "left").select(
        "set_a", "set_b", "n", F.coalesce("component", "node").alias("component")
    )
    full = sketches.where("n_shingles > 0").select("doc_id", "file", "row", "n_shingles", F.struct("set_a", "set_b").alias("set"))
    placed = hot_lookup(full, of.select(F.struct("set_a", "set_b").alias("set"), "n", "component"), "set", "n", total)
    placed = stored(placed.select("doc_id", "file", "row", "n_shingles", "component"), "placed")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "file", "row"))
    heads = placed.groupBy("component").agg(first.alias("head"), F.count(F.lit(1)).alias("n"))
    found = hot_lookup(placed, stored(heads, "heads"), "component", "n", total)
    alone = sketches.where("n_shingles = 0").select("doc_id", "file", "row", "n_shingles", F.struct("doc_id", "file", "row").alias("head"))
    found = found.select("doc_id", "file", "row", "n_shingles", F.struct("head.doc_id", "head.file", "head.row").alias("head"))
    return found.unionByName(alone).select(
        "doc_id",
        "file",
        "row",
        "n_shingles",
        F.col("head.doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("head.doc_id"), F.lit(False)).alias("kept"),
        (F.struct("file", "row") == F.struct("head.file", "head.row")).alias("stays"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, at 85 percent shared shingles."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
