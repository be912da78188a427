"""Operators on documents, against brute-force versions on small rows with odd cases."""

import os
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.llm.decontamination import Passages, find_passages, without_passages
from farelens.llm.exact_dedup import EXACT_DUPLICATES_SQL, deduplicate, exact_duplicates
from farelens.llm.line_templates import drop_recurring_lines
from farelens.llm.near_dedup import near_duplicates
from farelens.llm.packing import Bins, pack
from farelens.llm.records import read_records, tokenized_documents, write_records
from farelens.llm.sharding import shard
from farelens.llm.toxicity import train_toxicity

SCHEMA = "doc_id long, text string, source string, shard string"


def words(seed: int, n: int) -> list[str]:
    return [f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a repeated row, nulls, blanks and one very long text."""
    texts = [" ".join(words(k, 120)) for k in range(12)]
    texts += [texts[0], texts[0], texts[1].upper()]
    for k in range(8):
        near = words(2, 120)
        near[10 * k] = "changed"
        texts.append(" ".join(near))
    texts += [None, "", " \n ", "two words", "Two  words", " ".join(words(99, 30_000))]
    found = [(k, t, "a" if k % 3 else None, "x") for k, t in enumerate(texts)]
    return [*found, found[5], (None, texts[3], "b", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates_match_sql(spark, small):
    got = {tuple(r) for r in exact_duplicates(spark, small).collect()}
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{small}/documents.parquet'")
    assert got == set(duckdb.sql(EXACT_DUPLICATES_SQL).fetchall())


def test_colliding_digests_are_told_apart(docs, rows):
    got = deduplicate(docs, digest=lambda t: F.length(t).cast("string")).collect()
    groups = defaultdict(list)
    for k, text, *_ in rows:
        groups[text or ""].append(k)
    assert sum(r["kept"] for r in got) == len(groups) and len(got) == len(rows)
    size = {k: len(g) for g in groups.values() for k in g}
    assert all(r["group_size"] == size[r["doc_id"]] for r in got)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for k, text, *_ in rows:
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    reach = {k: k for k in sets}
    ids = sorted(k for k in sets if k is not None)
    for _ in ids:
        for a in ids:
            for b in ids:
                both, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= 85 * union:
                    reach[a] = reach[b] = min(reach[a], reach[b])
        if all(reach[reach[k]] == reach[k] for k in ids):
            break
    got = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {k: len(s) for k, s in sets.items()}
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == {k: reach[k] for k in ids}
    assert sum(r["stays"] for r in got) == len({reach[k] for k in ids})


def test_shards_are_even_and_gapless(docs, rows):
    got = shard(docs.where("length(text) < 10000 OR text IS NULL"), 3, "doc_id").collect()
    assert len(got) == len(rows) - 1
    sizes = defaultdict(int)
    for s in range(3):
        own = [r for r in got if r["shard"] == s]
        sizes[s] = sum(r["size"] for r in own)
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)


def test_packing_keeps_all_bytes_and_respects_conflicts(docs, rows):
    got = pack(docs, capacity=4096, per_source=2).collect()
    assert sum(r["length"] for r in got) == sum(len((t or "").encode()) + 1 for _, t, *_ in rows)
    text = {k: t or "" for k, t, *_ in rows}
    bins = defaultdict(list)
    for r in got:
        bins[r["bin"]].append(r)
    for held in bins.values():
        held.sort(key=lambda r: r["position"])
        assert all(a["position"] + a["length"] <= b["position"] for a, b in zip(held, held[1:]))
        assert held[-1]["position"] + held[-1]["length"] <= 4096
        assert len({text[r["doc_id"]] for r in held}) == len(held)


def test_pieces_are_whole_characters(spark):
    """Characters of one to four bytes, and texts that end just before, at and after a bin's end."""
    texts = ["aé€😀" * 40, "😀" * 16, "€" * 21, "b" * 63, "b" * 64, "b" * 61, "é" * 32, "", None]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, source string")
    found = defaultdict(list)
    for r in sorted(pack(docs, capacity=64).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        data = (texts[r["doc_id"]] or "").encode() + b"\n"
        assert 0 < r["length"] <= 64
        found[r["doc_id"]].append(data[r["from_byte"] : r["from_byte"] + r["length"]].decode())
    assert {k: "".join(f) for k, f in found.items()} == {k: (t or "") + "\n" for k, t in enumerate(texts)}
    assert len(found[3]) == 1 and len(found[4]) == 2


def test_bins_are_the_tightest_that_fit():
    """Every choice against a look at all bins."""
    rng = np.random.default_rng(3)
    bins, held = Bins(100, 2), []
    for _ in range(600):
        length, source, cluster = int(rng.integers(1, 60)), int(rng.integers(0, 6)), int(rng.integers(0, 40))
        fits = [
            b["room"] for b in held
            if b["room"] >= length and b["sources"].count(source) < 2 and cluster not in b["clusters"]
        ]
        at, position = bins.put(length, source, cluster)
        if at == len(held):
            assert not fits
            held.append({"room": 100, "sources": [], "clusters": set()})
        else:
            assert held[at]["room"] == min(fits)
        assert position == 100 - held[at]["room"] and cluster not in held[at]["clusters"]
        held[at]["room"] -= length
        held[at]["sources"].append(source)
        held[at]["clusters"].add(cluster)
        assert held[at]["sources"].count(source) <= 2


def test_given_clusters_are_kept_apart(spark):
    rows = [(k, f"text {k}", None, k % 3 or None) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, file long")
    bins = defaultdict(list)
    for r in pack(docs, cluster="file").collect():
        bins[r["bin"]].append(r["doc_id"] % 3)
    assert len(bins) == 10 and all(found.count(1) <= 1 and found.count(2) <= 1 for found in bins.values())


def test_recurring_lines_are_dropped_with_changed_fields(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    own = [" ".join(words(k, 9)).translate(letters) for k in range(12)]
    rows = [(k, f"{t}\nCopyright 20{k} by the authors of text {k} all rights kept", "a", "x") for k, t in enumerate(own)]
    got = drop_recurring_lines(spark.createDataFrame([*rows, (99, None, None, None)], SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {**dict(enumerate(own)), 99: ""}


def test_each_notice_of_a_leaf_is_dropped(spark):
    """The notices begin alike and are as long; one text repeats a line of its own more often than any notice."""
    letters = str.maketrans("0123456789", "abcdefghij")
    own = [" ".join(words(k, 9)).translate(letters) for k in range(45)]
    notices = ["Licensed under the Apache License, Version 2.0.", "Licensed under the Mozilla Public License 2.0."]
    rows = [(k, f"{t}\n{notices[k % 3 == 0]}", "a", "x") for k, t in enumerate(own[:40])]
    rows += [(40, "\n".join(["Licensed under the terms told below here"] * 60), "a", "x")]
    varied = "Licensed under the rules of group {} by its owner {} for any use at all".format
    rows += [(50 + k, varied(*own[k].split()[:2]), "a", "x") for k in range(12)]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {**dict(enumerate(own[:40])), 40: rows[40][1], **{50 + k: "" for k in range(12)}}


def test_long_passages_need_fewer_texts_and_stay_in_one(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    own = [" ".join(words(k, 9)).translate(letters) for k in range(6)]
    long, short = (" ".join(words(k, n)).translate(letters) for k, n in ((50, 51), (51, 9)))
    rows = [(k, f"{t}\n{long if k < 2 else short}", "a", "x") for k, t in enumerate(own)]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = 0 if got[0] == rows[0][1] else 1
    assert got == {k: own[k] if k == 1 - first else t for k, t, *_ in rows}


def test_long_passages_of_near_copies_are_not_lost(spark):
    """Texts that differ in a few words of a long passage: one version of it stays, and so do their own lines."""
    letters = str.maketrans("0123456789", "abcdefghij")
    passages = [" ".join(words(200 + k, 80)).translate(letters) for k in range(5)]
    own = [" ".join(words(k, 9)).translate(letters) for k in range(20)]
    rows = [(k, f"{t}\n{passages[k % 5]} changed{'abcd'[k // 5]}", "a", "x") for k, t in enumerate(own)]
    got = [r["text"].split("\n") for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(t[0] for t in got) == sorted(own)
    assert sorted(t[1].rpartition(" ")[0] for t in got if len(t) > 1) == sorted(passages)


def test_passages_are_found_with_edits():
    item = " ".join(words(1, 40))
    changed = item.replace(item[50:53], "#", 1).upper()
    found = Passages([7], [item]).search(["", f"{'x' * 500} {changed} tail", " ".join(words(5, 300)), item])
    assert [len(f) for f in found] == [0, 1, 0, 1]
    assert found[3][0] == {"item_id": 7, "from_char": 0, "to_char": len(item), "edits": 0}


def test_blocks_of_a_benchmark_find_what_one_does(spark):
    """Items that are null, empty, short and repeated; every document with an item is found, whatever the block size."""
    items = [(k, " ".join(words(300 + k, 30))) for k in range(6)] + [(7, None), (8, ""), (9, "w1"), (0, " ".join(words(300, 30)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"{' '.join(words(k, 50))} {items[k % 6][1] if k % 2 else ''}" for k in range(12)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = sorted((k, i) for k, t in enumerate(texts) for i, item in items if item and len(item) > 12 and item in (t or ""))
    for size in (10**6, 300):
        assert sorted((r["doc_id"], r["item_id"]) for r in find_passages(docs, benchmark, "doc_id", block_chars=size).collect()) == want
        clean = without_passages(docs, benchmark, block_chars=size)
        assert sorted(r["doc_id"] for r in clean.collect()) == sorted({*range(14)} - {k for k, _ in want})
    assert find_passages(docs, benchmark.limit(0), "doc_id").count() == 0
    assert without_passages(docs, benchmark.limit(0)).count() == 14


def test_token_records_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = spark.createDataFrame([(500, " a  b \n\n c ", "a", "x"), (501, "a  b", "a", "x")], SCHEMA)
    index = write_records(docs.unionByName(odd), file, 2, str(tmp_path))
    got = read_records(index, str(tmp_path)).collect()
    text = {**{k: t or "" for k, t, *_ in rows}, 500: " a  b \n\n c ", 501: "a  b"}
    tokenizer = Tokenizer.from_file(file)
    assert len(got) == len(rows) + 2
    assert all(r["ids"] == [*tokenizer.encode(text[r["doc_id"]], add_special_tokens=False).ids, 2] for r in got)


def test_toxicity_generalises_to_unseen_texts(spark):
    """The insults are made up for the test."""
    bad = lambda k: zlib.crc32(str(k).encode()) % 4 == 0
    letters = lambda k: " ".join("".join(chr(97 + int(c) + (int(c) > 4)) for c in w[1:]) * 2 for w in words(k, 60))
    rows = [(k, letters(k) + (f" grumblo{'xyz'[k % 3]} snarkety" if bad(k) else ""), "a", "x") for k in range(1600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, int(bad(k))) for k in range(1200)], "doc_id long, toxic int")
    model = train_toxicity(docs.where("doc_id < 1200"), labels)
    scores = {k: model.score(t) for k, t, *_ in rows[1200:]}
    assert np.mean([(s >= 0.7) == bad(k) for k, s in scores.items()]) > 0.9
    assert 0 <= model.score(None) < 0.7
    assert train_toxicity(docs, labels.limit(0)).score("any") == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    for found in (deduplicate(none), near_duplicates(none), shard(none, 3, "doc_id"), pack(none), drop_recurring_lines(none)):
        assert found.count() == 0


def test_places_and_checksums_of_given_documents(spark, small):
    """Tokens before each document and the checksum of its ids, against the plain tokenizer."""
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder")
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want, start = {}, 0
    for doc_id, text in sorted(tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want[doc_id] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert {r["doc_id"]: tuple(r)[1:] for r in tokenized_documents(spark, small).collect()} == want
