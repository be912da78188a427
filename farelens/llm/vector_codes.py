"""Vector codes: every part of a vector becomes the number of its nearest codebook entry.

Components are scaled and rounded down to integers, and vectors are cut into equal parts,
each part position with a codebook of its own. All arithmetic is on integers, so codebooks
and codes are the same however the rows are spread over tasks.

Vectors repeat the same few integers in each dimension. So a task lists the distinct
integers of a dimension once, tabulates their squared differences to all entries, and
gets the distances of a part by gathering and adding rows of these tables. Codebooks are
refined by exact sums per entry, added up in the task first; the driver receives one sum
per entry and dimension, whatever the number of vectors.

Defined cases: left out are null vectors, vectors with a null, infinite or NaN component or
one that scales beyond ``LARGEST``, and vectors of another length than most. Repeated
ids and equal vectors are separate rows. With fewer vectors than entries, codebooks are
smaller. Where the length is no multiple of the parts, parts differ by one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import stored
from farelens.operators.dims import sized_broadcast

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Larger integers could overflow a sum of squared differences.
LARGEST = 1 << 26
#: Rows whose distances are held at once.
BLOCK = 4096


def integers(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of usable vectors in ``batch``, and their scaled components."""
    column = batch["vector"]
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    values = column.filter(usable).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    scaled = np.floor(values * SCALE)
    sound = (np.abs(scaled) <= LARGEST).all(axis=1)
    return np.flatnonzero(usable.to_numpy(zero_copy_only=False))[sound], scaled[sound].astype(np.int64)


@dataclass(frozen=True)
class Codebooks:
    """``entries`` has a row per entry with the components of all parts side by side."""

    entries: np.ndarray
    parts: int

    def spans(self) -> list[tuple[int, int]]:
        cuts = [self.entries.shape[1] * k // self.parts for k in range(self.parts + 1)]
        return list(zip(cuts, cuts[1:]))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every vector and part, the nearest entry (ties: the first) and its squared distance."""
        codes = np.empty((len(vectors), self.parts), np.int64)
        errors = np.empty_like(codes)
        tables, places = [], []
        for d in range(vectors.shape[1]):
            known, place = np.unique(vectors[:, d], return_inverse=True)
            tables.append((known[:, None] - self.entries[None, :, d]) ** 2)
            places.append(place)
        for p, (start, end) in enumerate(self.spans()):
            most = sum(int(t.max()) for t in tables[start:end]) if len(vectors) else 0
            kind = np.int32 if most < 1 << 31 else np.int64
            own = [t.astype(kind) for t in tables[start:end]]
            for at in range(0, len(vectors), BLOCK):
                rows = slice(at, at + BLOCK)
                distances = np.zeros((len(vectors[rows]), len(self.entries)), kind)
                for table, place in zip(own, places[start:end]):
                    distances += table[place[rows]]
                codes[rows, p] = distances.argmin(axis=1)
                errors[rows, p] = distances.min(axis=1)
        return codes, errors

    def refined(self, vectors: DataFrame) -> Codebooks:
        """Each entry moved to the mean of its parts, rounded down; unused entries stay."""
        count, length = self.entries.shape
        spans = self.spans()

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, used = np.zeros((length, count), np.int64), np.zeros((self.parts, count), np.int64)
            for b in batches:
                rows = integers(b, length)[1]
                codes = self.nearest(rows)[0]
                for p, (start, end) in enumerate(spans):
                    used[p] += np.bincount(codes[:, p], minlength=count)
                    for d in range(start, end):
                        totals[d] += np.bincount(codes[:, p], rows[:, d], count).astype(np.int64)
            cells = np.concatenate([totals, used]).ravel()
            at = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(cells[at])], names=["cell", "total"])

        cells = np.zeros((length + self.parts) * count, np.int64)
        for r in vectors.mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
            cells[r["cell"]] = r["total"]
        cells = cells.reshape(-1, count)
        entries = self.entries.copy()
        for p, (start, end) in enumerate(spans):
            used = cells[length + p]
            entries[used > 0, start:end] = (cells[start:end, used > 0] // used[used > 0]).T
        return Codebooks(entries, self.parts)

    def sha256(self) -> str:
        """Checksum of all components by part, entry and place, as decimal text."""
        ordered = np.concatenate([self.entries[:, a:b].ravel() for a, b in self.spans()])
        return hashlib.sha256(",".join(map(str, ordered.tolist())).encode()).hexdigest()


def first_vectors(vectors: DataFrame, length: int, count: int) -> np.ndarray:
    """The usable vectors with the ``count`` smallest ids; each task passes on no more than that."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for b in batches:
            at, rows = integers(b, length)
            found = sorted([*found, *zip(b["id"].take(pa.array(at)).to_pylist(), rows.tolist())], key=lambda r: (r[0] is not None, r))[:count]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], t) for k, t in enumerate([pa.int64(), pa.list_(pa.int64())])], names=["id", "entry"])

    found = vectors.mapInArrow(smallest, "id long, entry array<long>").orderBy("id", "entry").limit(count).collect()
    return np.array([r["entry"] for r in found], np.int64).reshape(len(found), length)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for ``id, vector`` rows, started from the vectors with the smallest ids."""
    sizes = vectors.where("vector IS NOT NULL").groupBy(F.size("vector").alias("n")).count()
    most = sizes.orderBy(F.desc("count"), "n").first()
    length = most["n"] if most else 0
    books = Codebooks(first_vectors(vectors, length, entries), parts)
    for _ in range(rounds if len(books.entries) else 0):
        books = books.refined(vectors)
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Every usable row of ``id, vector, label`` as ``id, label, code, error``.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance to the entries.
    """
    length = books.entries.shape[1]
    digits = np.array([f"{k:02x}" for k in range(256)], "S2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches if len(books.entries) else ():
            at, rows = integers(b, length)
            if len(at):
                codes, errors = books.nearest(rows)
                text = np.ascontiguousarray(digits[codes]).view(f"S{2 * books.parts}").ravel()
                kept = b.take(pa.array(at))
                columns = [kept["id"], kept["label"], pa.array(text).cast(pa.string()), pa.array(errors.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "code", "error"])

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id long, label {kind}, code string, error long")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings to 16 bytes each, with the error of every vector and label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    books = fit_codebooks(vectors.select("id", "vector"))
    coded = stored(encode(vectors, books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    found = coded.join(sized_broadcast(labels), F.col("label").eqNullSafe(F.col("own")))
    return found.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
