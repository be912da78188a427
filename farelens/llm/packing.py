"""Best-fit packing of documents into training sequences, with conflicts.

A bin is one training sequence. It holds at most one document of a duplicate cluster and
at most ``PER_SOURCE`` documents of one source. Open bins are kept by the room they have
left; a document goes to the fullest bin that still has room and no conflict, and the
search moves on to the next larger room until it finds one.

Each task packs one random part of the documents, longest first, so copies and large
sources spread over all tasks and no task grows with the table. Bins with equal room,
sources and clusters are tried together, so thousands of copies cost one look.

Defined cases: a text longer than a bin is cut between characters into pieces that fill bins
of their own, but for up to six bytes, and a rest that is packed as a document is; null texts take a separator; a null source
never conflicts; repeated rows are copies of each other. Nothing is left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import located

#: Bytes in a bin; a document takes the bytes of its text and one separator.
CAPACITY = 16384
PER_SOURCE = 4
#: Rows that one task packs.
PART_ROWS = 20_000


class Bins:
    """Open bins of one task, ordered by the room they have left."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.rooms = 0  # bit r is set if some bin has room r
        self.by_room: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(dict)
        self.count = 0

    def put(self, length: int, source: int | None, cluster: int | None) -> tuple[int, int]:
        """Place one document; return its bin and where it starts there.

        A source has ``per_source`` bits in the source bitmap, set one after the other.
        A cluster has one bit in the cluster bitmap, or None if it cannot conflict.
        """
        full = 0 if source is None else 1 << (source * self.per_source + self.per_source - 1)
        copy = 0 if cluster is None else 1 << cluster
        room = length
        while wider := self.rooms >> room:
            room += (wider & -wider).bit_length() - 1
            kinds = self.by_room[room]
            kind = next((k for k in kinds if not k[0] & full and not k[1] & copy), None)
            if kind is not None:
                chosen = kinds[kind].pop()
                if not kinds[kind]:
                    del kinds[kind]
                if not kinds:
                    self.rooms ^= 1 << room
                break
            room += 1
        else:
            chosen, kind, room = self.count, (0, 0), self.capacity
            self.count += 1
        sources, clusters = kind
        if source is not None:
            used = sources >> source * self.per_source & (1 << self.per_source) - 1
            sources |= (used + 1) << source * self.per_source
        left = room - length
        if left:
            self.by_room[left].setdefault((sources, clusters | copy), []).append(chosen)
            self.rooms |= 1 << left
        return chosen, self.capacity - room


def cuts(text: Column, capacity: int) -> Column:
    """Where the pieces of a text start and the last one ends, in bytes, with the separator.

    A UTF-8 character has at most three bytes after its first. So cuts are planned three bytes
    short of a bin, then each moves back to the first byte of the character it would part.
    """
    size = F.octet_length(text).cast("long") + 1
    step = capacity - 3

    def before_character(data: Column, at: Column) -> Column:
        # The last three bytes up to `at`, in hex; later bytes of a character begin with 8, 9, A or B.
        last = F.hex(F.substring(data, at - 1, F.lit(3)))
        later = F.length(F.regexp_extract(last, "^(?:..)*?((?:[89AB].)*)$", 1)) / 2
        return F.when((at == 0) | (at >= F.octet_length(data)), at).otherwise(at - later.cast("long"))

    planned = F.sequence(F.lit(0).cast("long"), size - 1, F.lit(step).cast("long"))
    moved = F.flatten(F.transform(F.array(text.cast("binary")), lambda data: F.transform(planned, lambda at: before_character(data, at))))
    return F.concat(F.when(size <= capacity, F.array(F.lit(0).cast("long"))).otherwise(moved), F.array(size))


def pack(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, cluster: str | None = None) -> DataFrame:
    """One row per document or piece of one: ``doc_id, piece, from_byte, length, bin, position``.

    ``length`` counts the separator, ``position`` is where the piece starts in its bin. ``cluster``
    names a column that is equal for documents to keep apart, such as groups of near copies; where
    it is null or not given, equal texts are kept apart.
    """
    if capacity < 8:
        raise ValueError("a bin takes at least 8 bytes")
    text = F.coalesce("text", F.lit(""))
    group = F.xxhash64(text)
    if cluster:
        group = F.when(F.col("cluster_of").isNull(), group).otherwise(F.xxhash64(F.lit("cluster"), "cluster_of"))
    rows = located(docs, "doc_id", "text", "source", *([F.col(cluster).alias("cluster_of")] if cluster else []))
    rows = rows.select("doc_id", "source", "file", "row", group.alias("cluster"), cuts(text, capacity).alias("cuts"))
    pieces = rows.select("*", F.posexplode(F.slice("cuts", F.lit(1), F.size("cuts") - 1)).alias("piece", "from_byte"))
    pieces = pieces.withColumn("piece", F.col("piece").cast("long"))
    pieces = pieces.withColumn("length", F.element_at("cuts", F.col("piece").cast("int") + 2) - F.col("from_byte"))
    parts = max(1, -(-docs.count() // PART_ROWS))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("length", "descending"), ("file", "ascending"), ("row", "ascending"), ("piece", "ascending")])
        names, clusters = table["source"].to_pylist(), table["cluster"].to_pylist()
        source_bit = {s: k for k, s in enumerate(sorted({s for s in names if s is not None}))}
        cluster_bit = {c: k for k, c in enumerate(sorted(c for c, n in Counter(clusters).items() if n > 1))}
        bins, base = Bins(capacity, per_source), TaskContext.get().partitionId() << 32
        placed = [bins.put(n, source_bit.get(s), cluster_bit.get(c)) for n, s, c in zip(table["length"].to_pylist(), names, clusters)]
        found = table.select(["doc_id", "piece", "from_byte", "length"])
        found = found.append_column("bin", pa.array([base + b for b, _ in placed], pa.int64()))
        yield from found.append_column("position", pa.array([p for _, p in placed], pa.int64())).to_batches()

    spread = pieces.repartition(parts, F.xxhash64("file", "row", "piece"))
    kind = dict(docs.select("doc_id").dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece long, from_byte long, length long, bin long, position long"
    return spread.select("doc_id", "source", "cluster", "file", "row", "piece", "from_byte", "length").mapInArrow(fill, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 16 KiB."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
