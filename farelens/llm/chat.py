"""Chat formatting by columnar byte assembly.

A conversation becomes one string, turn after turn::

    <|im_start|>role
    text<|im_end|>

The strings that mark turns here or in other common chat formats are control strings.
Where a text or role contains one, a backslash after its first character breaks it, and
one more is put where backslashes stand there already; so reading back is exact.

Each batch is assembled at once: segment lengths give the place of every header, text and
footer, and their bytes are scattered into one preallocated Arrow buffer. The loss mask
lists the byte ranges of what the assistant said.

Defined cases: null roles and texts are empty; turns without a number come first, turns with
the same number in order of role and text; rows without a conversation id form one
conversation. A conversation is one value and must fit in a task's memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.words import text_bytes

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat formats, without their first character.
CONTROL_ENDS = ["|im_start|>", "|im_end|>", "|endoftext|>", "s>", "/s>", "INST]", "/INST]", "<SYS>>", "</SYS>>"]
_ENDS = "|".join(re.escape(c) for c in CONTROL_ENDS)
_ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{_ENDS}))")

FORMATTED = "conv_id long, text string, loss_from array<long>, loss_to array<long>"


def escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column, ""), rf"([<\[])(\\*(?:{_ENDS}))", r"\1\\\2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def escape_role(column: pa.Array) -> pa.Array:
    """Roles end at a line break, so their own are written as ``\\n``."""
    return pc.replace_substring(pc.replace_substring(escape(column), "\\", "\\\\"), "\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations whose turns stand in order."""
    conv, n = turns["conv_id"].combine_chunks(), len(turns)
    role, text = turns["role"].combine_chunks(), turns["text"].combine_chunks()
    header = pc.binary_join_element_wise(OPEN, escape_role(role), "\n", "")
    columns = [text_bytes(header), text_bytes(escape(text)), text_bytes(pa.array([CLOSE]).take(pa.array(np.zeros(n, np.int64))))]
    sizes = np.stack([np.diff(at) for _, at in columns], axis=1)
    place = np.concatenate([[0], np.cumsum(sizes)])
    buffer = pa.allocate_buffer(int(place[-1]))
    out = np.frombuffer(buffer, np.uint8)
    for k, (data, at) in enumerate(columns):
        shift = place[k:-1:3] - at[:-1]
        out[np.arange(len(data)) + np.repeat(shift, sizes[:, k])] = data

    ids = pc.fill_null(conv, 0).to_numpy(zero_copy_only=False), conv.is_null().to_numpy(zero_copy_only=False)
    new = np.concatenate([[True], (ids[0][1:] != ids[0][:-1]) | (ids[1][1:] != ids[1][:-1])])
    first = np.flatnonzero(new)
    starts = np.append(place[first * 3], place[-1])
    texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(starts.astype(np.int64)), buffer)
    spoken = np.flatnonzero(pc.fill_null(pc.equal(role, "assistant"), False).to_numpy(zero_copy_only=False))
    own = np.searchsorted(first, spoken, side="right") - 1
    at = np.searchsorted(own, np.arange(len(first) + 1)).astype(np.int32)
    spans = [pa.ListArray.from_arrays(at, place[spoken * 3 + k] - starts[own]) for k in (1, 2)]
    return pa.RecordBatch.from_arrays([conv.take(pa.array(first)), texts.cast(pa.string()), *spans], names=["conv_id", "text", "loss_from", "loss_to"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble batch by batch; the last conversation of a batch waits for the next one."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch["conv_id"]
        last = pc.fill_null(pc.equal(ids, ids[-1]), False) if ids[-1].is_valid else ids.is_null()
        begin = int(np.flatnonzero(~last.to_numpy(zero_copy_only=False))[-1]) + 1 if not pc.all(last).as_py() else 0
        if begin:
            yield assemble(pa.Table.from_batches([*waiting, batch.slice(0, begin)]))
            waiting = []
        elif waiting and waiting[-1]["conv_id"][-1] != ids[0]:
            yield assemble(pa.Table.from_batches(waiting))
            waiting = []
        waiting.append(batch.slice(begin))
    if waiting:
        yield assemble(pa.Table.from_batches(waiting))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, text, loss_from, loss_to`` (byte ranges)."""
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions(*order).drop("turn").mapInArrow(_format, FORMATTED)


def parse(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = (part.removesuffix(CLOSE).partition("\n") for part in text.split(OPEN)[1:])
    return [(unescape_role(role), unescape(said)) for role, _, said in turns]


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, read back from their text and mask."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                turns, data = parse(r["text"]), r["text"].encode()
                spoken = "".join(unescape(data[a:b].decode()) for a, b in zip(r["loss_from"], r["loss_to"]))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                sha = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, spoken)]
                rows.append((r["conv_id"], len(turns), sha[0], len(spoken), sha[1], len(r["text"])))
            if rows:
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(digest, schema)
