"""Search for benchmark passages in documents, allowing for edits.

By the q-gram lemma, a passage of m characters that was changed by at most k edits still
shares m - q + 1 - kq of its q-grams with the original, all within k diagonals of each
other. So the q-grams that a text shares with an item are counted in overlapping bands of
diagonals, bands with too few are passed over, and only the rest is aligned.

The benchmark is the query set. It is searched for in blocks of bounded size, one after the
other, so neither the driver nor a task ever holds more than a block or two, however large the
benchmark is. Each text is searched whole. Letter case of A-Z and kinds of white space do not
matter.

Defined cases: null texts match nothing; items of fewer than ``Q`` characters cannot be told
from ordinary text and match nothing; repeated items are reported each; an empty benchmark
matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import located, stored

Q = 12
#: Edits allowed for each character of an item.
EDITS = 0.05
#: Characters of items in one block.
BLOCK_CHARS = 4_000_000
#: Characters of texts searched at once.
RUN_CHARS = 1 << 19

FOUND = "array<struct<item_id: bigint, from_char: bigint, to_char: bigint, edits: bigint>>"
_TYPE = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "from_char", "to_char", "edits")]))
_MULTIPLIER = 0x9E3779B97F4A7C15
_PLAIN = np.arange(128, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32


def characters(text: str) -> np.ndarray:
    """Code points of a text, with A-Z as a-z and white space as space."""
    found = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    ascii_only = found < 128
    found[ascii_only] = _PLAIN[found[ascii_only]]
    return found


def q_grams(chars: np.ndarray) -> np.ndarray:
    """A hash for every run of ``Q`` characters."""
    if len(chars) < Q:
        return np.empty(0, np.uint64)
    total = np.zeros(len(chars) - Q + 1, np.uint64)
    runs, size, done = chars.astype(np.uint64), 1, 0
    while size <= Q:  # runs holds the hashes of all runs of `size` characters
        if Q & size:
            total += runs[done : done + len(total)] * np.uint64(pow(_MULTIPLIER, done, 2**64))
            done += size
        runs = runs[: len(runs) - size] + runs[size:] * np.uint64(pow(_MULTIPLIER, size, 2**64))
        size *= 2
    return total ^ (total >> np.uint64(32))


def least_edits(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """``edits, start, end`` of the part of ``text`` closest to ``item``, if within ``most`` edits.

    Row i of the alignment covers the diagonals 0 to ``len(text) - len(item) + most``.
    """
    width = len(text) - len(item) + most + 1
    if width < 1:
        return None
    padded = np.concatenate([text, np.full(most + 1, 2**32 - 1, np.uint32)])
    at, far = np.arange(width), len(item) + len(text)
    cost, start = np.zeros(width, np.int64), at.copy()
    for i, char in enumerate(item):
        stay = cost * far + start + far * (padded[i : i + width] != char)
        skip = np.append((cost * far + start)[1:] + far, far * far)
        best = np.minimum(stay, skip)
        best = np.minimum.accumulate(best - at * far) + at * far
        cost, start = best // far, best % far
    ends = at + len(item)
    cost[ends > len(text)] = far
    k = int(cost.argmin())
    return (int(cost[k]), int(start[k]), int(ends[k])) if cost[k] <= most else None


class Passages:
    """An index of benchmark items by their q-grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.texts = ids, texts

    def __reduce__(self):
        return Passages, (self.ids, self.texts)

    @cached_property
    def index(self) -> tuple:
        items = [characters(t) for t in self.texts]
        length = np.array([len(x) for x in items], np.int64)
        edits = np.maximum(0, np.minimum((length * EDITS).astype(np.int64), (length - Q) // Q))
        grams = [q_grams(x) for x in items]
        key = np.concatenate([np.empty(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(key, kind="stable")
        seen = np.zeros(1 << 22, bool)
        seen[key & np.uint64(len(seen) - 1)] = True
        return items, length, edits, key[order], item[order], place[order], seen

    def search(self, texts: list[str]) -> list[list[dict]]:
        """The passages found in each text."""
        items, length, edits, key, item, place, seen = self.index
        chars = [characters(t) for t in texts]
        start = np.concatenate([[0], np.cumsum([len(c) for c in chars])]).astype(np.int64)
        grams = q_grams(np.concatenate([np.empty(0, np.uint32), *chars]))
        at = np.flatnonzero(seen[grams & np.uint64(len(seen) - 1)])
        low, high = np.searchsorted(key, grams[at], "left"), np.searchsorted(key, grams[at], "right")
        of = np.searchsorted(start, at, side="right") - 1
        whole = at + Q <= start[of + 1]  # not across two texts
        at, low, size, of = at[whole], low[whole], (high - low)[whole], of[whole]
        entry = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        of, at, which = np.repeat(of, size), np.repeat(at, size), item[entry]
        diagonal = at - start[of] - place[entry] + length[which]
        step = edits[which] + 1
        found: list[list[dict]] = [[] for _ in texts]
        if not len(at):
            return found
        # A band is two steps wide and starts at every step, so k diagonals always fit in one.
        hits = np.stack([np.tile(of, 2), np.tile(which, 2), np.concatenate([diagonal // step, diagonal // step - 1])])
        bands, count = np.unique(hits, axis=1, return_counts=True)
        enough = count >= (length - Q + 1 - edits * Q)[bands[1]]
        best: dict[tuple[int, int, int], tuple[int, int]] = {}
        for text, k, band in bands[:, enough].T.tolist():
            most = int(edits[k])
            first = band * (most + 1) - int(length[k])
            a, b = max(0, first - most), first + int(length[k]) + 3 * most + 2
            match = least_edits(items[k], chars[text][a:b], most)
            if match:
                cost, begin, end = match
                spot = (text, k, a + end)
                best[spot] = min(best.get(spot, (cost, a + begin)), (cost, a + begin))
        for (text, k, end), (cost, begin) in sorted(best.items()):
            last = found[text][-1] if found[text] else None
            if last and last["item_id"] == self.ids[k] and begin < last["to_char"]:
                if cost < last["edits"]:
                    last.update(from_char=begin, to_char=end, edits=cost)
            else:
                found[text].append({"item_id": self.ids[k], "from_char": begin, "to_char": end, "edits": cost})
        return found

    def column(self, text: Column) -> Column:
        """The passages found in each text of a column."""
        shared = self

        @F.arrow_udf(FOUND)
        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                found, run, size = [], [], 0
                for t in pc.fill_null(batch, "").to_pylist():
                    run.append(t)
                    size += len(t)
                    if size >= RUN_CHARS:
                        found += shared.search(run)
                        run, size = [], 0
                yield pa.array(found + shared.search(run), _TYPE)

        return search(text)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Passages]:
    """``benchmark (item_id, text)`` in blocks of about ``block_chars``, fetched one at a time."""
    items = located(benchmark.where("text IS NOT NULL"), F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    block_of = F.pmod(F.xxhash64("file", "row"), F.lit(blocks))
    for block in range(blocks):
        rows = items.where(block_of == block).select("item_id", "text").orderBy("item_id", "text").collect()
        yield Passages([r["item_id"] for r in rows], [r["text"] for r in rows])


def find_passages(docs: DataFrame, benchmark: DataFrame, *columns: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``columns`` of ``docs`` with ``item_id, from_char, to_char, edits``, one row per passage found."""
    found = None
    for passages in _blocks(benchmark, block_chars):
        rows = docs.select(*columns, F.explode(passages.column(F.col("text"))).alias("found")).select(*columns, "found.*")
        found = rows if found is None else stored(found, "passages").unionByName(stored(rows, "passages"))
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that hold no passage; each block is searched for in what the last one left."""
    for number, passages in enumerate(_blocks(benchmark, block_chars)):
        docs = stored(docs, "searched") if number else docs
        docs = docs.where(F.size(passages.column(F.col("text"))) == 0)
    return docs


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark passage found in a document: where it stands and how many edits it has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "doc_id")
