"""Token files of length-delimited records, with an offset index for shuffled reads.

A record is: the payload's length (8 bytes, little-endian), the masked checksum of those
8 bytes (4), the payload, and the masked checksum of the payload (4). The payload is the
document's token ids as unsigned integers of 2 bytes, or 4 for large vocabularies. A mask
keeps a checksum from matching when records are stored inside other records.

Documents are sorted by id across files. Each task writes files under names of its own
and reports them through the index, which Spark commits; a file left by a lost or repeated
task is in no index. Readers go by the index, in any order.

Defined cases: a null text is empty and gives only the end id; rows without an id come
first; repeated rows are written one by one.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.tables import located, scratch, stored
from farelens.llm.words import runs, span_hashes, text_bytes

INDEX = "doc_id long, file string, place long, file_start long, at long, size long"
#: Words whose ids a worker remembers, and bytes of text that it encodes at once.
MEMORY, RUN_BYTES = 1_000_000, 1 << 20
#: A space before more white space or the end; such texts are not encoded word by word.
RUN_OF_SPACE = re.compile(r" (?:\s|\Z)")


def masked(data: bytes) -> int:
    """Checksum of ``data``, rotated and shifted."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of a record; raises ValueError if it is damaged."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12 : 12 + length]
    if check != masked(record[:8]) or len(record) != length + 16 or struct.unpack_from("<I", record, 12 + length)[0] != masked(payload):
        raise ValueError("damaged record")
    return payload


class Encoder:
    """A tokenizer that remembers the ids of words it has seen.

    Byte-level tokenizers never join text across the start of a space that stands between
    two words, so a text may be encoded word by word, each with the space before it. Texts
    with longer runs of white space are encoded whole. Words are known by a 64-bit hash.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        # A byte-level token is written with one character for each of its bytes.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.forget()

    def forget(self) -> None:
        self.keys, self.entries = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.starts = np.empty(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32), np.zeros(1, np.int64)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column."""
        data, at = text_bytes(column)
        whole = np.array([bool(RUN_OF_SPACE.search(t or "")) for t in column.to_pylist()], bool)
        for a, b in runs(at, RUN_BYTES):
            yield from self._encode_run(data[at[a] : at[b]], at[a : b + 1] - at[a], whole[a:b])

    def _encode_run(self, data: np.ndarray, at: np.ndarray, whole: np.ndarray) -> Iterator[np.ndarray]:
        spaces = np.flatnonzero(data == 32)
        spaces = spaces[~whole[np.searchsorted(at, spaces, side="right") - 1]]
        starts = np.unique(np.concatenate([spaces, at[:-1][np.diff(at) > 0]]))
        bounds = np.append(starts, len(data))
        keys, first, back = np.unique(span_hashes(data, starts, bounds[1:]), return_index=True, return_inverse=True)
        after_space = np.isin(starts[first], spaces, assume_unique=True)
        entry = self._entries(keys, data, bounds[first], bounds[first + 1], after_space)[back]
        size = self.starts[entry + 1] - self.starts[entry]
        place = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.starts[entry] - place[:-1], size) + np.arange(place[-1])]
        ends = place[np.searchsorted(starts, at)]
        return (ids[a:b] for a, b in zip(ends[:-1], ends[1:]))

    def _entries(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, after_space: np.ndarray) -> np.ndarray:
        """Where the ids of each of the sorted ``keys`` are kept; new words are encoded."""
        if len(self.keys) > MEMORY:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[at] == keys
        known &= at < len(self.keys)
        new = np.flatnonzero(~known)
        if len(new):
            joined, alone = new[after_space[new]], new[~after_space[new]]
            ids, sizes = self._encode_joined(data, starts[joined], ends[joined])
            if sizes is None:
                joined, alone = new[:0], new
                ids, sizes = np.empty(0, np.int64), np.empty(0, np.int64)
            words = [data[starts[k] : ends[k]].tobytes().decode() for k in alone]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            added = len(self.starts) - 1 + np.arange(len(new))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([*sizes, *map(len, found)]))
            self.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype), *(np.array(f, self.ids.dtype) for f in found)])
            entries = np.empty(len(keys), np.int64)
            entries[np.concatenate([joined, alone])] = added
            self.keys, self.entries = np.insert(self.keys, at[new], keys[new]), np.insert(self.entries, at[new], entries[new])
            at = np.searchsorted(self.keys, keys)
        return self.entries[at] if len(keys) else np.empty(0, np.int64)

    def _encode_joined(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """The ids of words that each begin with a space, encoded as one text, and how many each has.

        Ids are dealt back by the bytes they stand for. No counts if a token crosses two words.
        """
        place = np.concatenate([[0], np.cumsum(ends - starts)])
        text = data[np.repeat(starts - place[:-1], ends - starts) + np.arange(place[-1])].tobytes().decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        reached = np.concatenate([[0], np.cumsum(self.token_bytes[ids])])
        cuts = np.searchsorted(reached, place)
        fits = reached[-1] == place[-1] and np.array_equal(reached[cuts], place)
        return ids, np.diff(cuts) if fits else None


@cache
def encoder(tokenizer: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return Encoder(tokenizer)


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pafs.LocalFileSystem(), folder)


def write_records(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Write the token ids of all documents below ``folder``; return the stored offset index.

    The index has, for each document: ``doc_id``, its ``file``, its ``place`` in the file,
    the ids before it in the file, and where its record is.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        kind = "<u2" if max(coder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], kind).tobytes()
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name, out, place, ids_before, at = f"{uuid.uuid4().hex}.{kind[1:]}", None, 0, 0, 0
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}")
            for k in range(0, len(batch), 512):
                part, rows = batch.slice(k, 512), []
                for ids in coder.encode(part["text"]):
                    record = frame(ids.astype(kind).tobytes() + end)
                    out.write(record)
                    rows.append((name, place, ids_before, at, len(record)))
                    place, ids_before, at = place + 1, ids_before + len(ids) + 1, at + len(record)
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names=["doc_id", "file", "place", "file_start", "at", "size"])
        if out:
            out.close()

    rows = located(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    # Rows that repeat an id may still go to different files.
    keys = ["doc_id", "file", "row"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    return stored(ordered.mapInArrow(write, INDEX), "record-index")


def record_reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of an offset index into batches of the records they list."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, source = None, None
        for batch in batches:
            for k in range(0, len(batch), 256):
                part, found = batch.slice(k, 256), []
                for file, at, size in zip(*(part[c].to_pylist() for c in ("file", "at", "size"))):
                    if file != name:
                        name, source = file, store.open_input_file(f"{root}/{file}")
                    ids = np.frombuffer(unframe(source.read_at(size, at)), "<" + file.rpartition(".")[2])
                    found.append(ids.astype(np.int64))
                at = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(at, np.concatenate(found))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("doc_id", "file", "place", "file_start")), ids], names=["doc_id", "file", "place", "file_start", "ids"])

    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, file, place, file_start, ids`` of the records that ``index`` lists, checksums verified."""
    return index.mapInArrow(record_reader(folder), "doc_id long, file string, place long, file_start long, ids array<long>")


def file_starts(index: DataFrame) -> DataFrame:
    """``file, before``: the ids in all files that come earlier in document order."""
    last = F.max(F.struct("place", "file_start", (F.col("size") - 16).alias("bytes"), "file"))
    width = F.when(F.col("file").endswith("u2"), 2).otherwise(4)
    files = index.groupBy("file").agg(last.alias("last"), F.min(F.struct(F.coalesce("doc_id", F.lit(-(2**63))), "at")).alias("first"))
    files = files.withColumn("ids", F.col("last.file_start") + (F.col("last.bytes") / width).cast("long"))
    order = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("before"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records, read them back, and report place, length and checksum."""
    folder = scratch(spark, "records")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_records(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, 2, folder)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_reader(folder)(batches):
            at, ids = batch["ids"].offsets.to_numpy(), batch["ids"].values.to_numpy().astype("<u4")
            crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["file"], batch["file_start"], pa.array(np.diff(at).astype(np.int64)), pa.array(crc, pa.int64())],
                names=["doc_id", "file", "file_start", "n_tokens", "ids_crc32"],
            )

    read = index.mapInArrow(summarize, "doc_id long, file string, file_start long, n_tokens long, ids_crc32 long")
    found = read.join(file_starts(index), "file")
    return found.select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")
