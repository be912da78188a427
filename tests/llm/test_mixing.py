"""Budgets against raising them step by step, samples against sorting whole sources."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farelens.llm.mixing import mix, mixed_documents, word_count

SCHEMA = "doc_id long, source string, size long, taken string"


def shared_out(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight; what is above a source's limit goes to the others, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        part = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if part[s] > most * sizes[s]]
        if not over:
            return full | part
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.fixture(scope="module")
def docs(spark):
    """One source with most words, small ones, repeated rows, one very long text, nulls."""
    rows = [(k, "hot", 5 + k % 11) for k in range(3000)] + [(k, f"s{k % 7}", k % 13) for k in range(3000, 3400)]
    rows += [(1, "copies", 4)] * 500 + [(5000, None, 30), (None, None, None), (5001, "long", 90_000), (5002, "empty", 0), (5003, "s1", -4)]
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).drop("taken").repartition(7)


def test_targets_and_taken_words(docs):
    rows = mix(docs).collect()
    sizes, taken, target, n = Counter(), Counter(), {}, Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        n[r["source"]] += 1
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert len(rows) == docs.count() and sizes["hot"] > 0.2 * sizes.total()
    want = shared_out(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and all(r["source_size"] == sizes[s] for r in rows if r["source"] == s)
        assert abs(taken[s] - want[s]) <= (n[s] if s == "copies" else 1)


def test_whole_epochs_come_first_and_reruns_agree(docs):
    once, again = (Counter(map(tuple, mix(d).collect())) for d in (docs, docs.repartition(2)))
    assert once == again
    groups = defaultdict(list)
    for r in mix(docs).where("size > 0 AND source <> 'copies'").collect():
        groups[r["source"]].append((r["taken"], r["size"]))
    for rows in groups.values():
        epochs = min(t // s for t, s in rows)
        assert sum(t not in (epochs * s, (epochs + 1) * s) for t, s in rows) <= 1


def test_quality_decides_who_enters(docs):
    found = mix(docs, F.when(F.col("doc_id") % 2 == 0, 8.0).otherwise(1.0), share=0.5).where("source = 'hot'")
    good, bad = (found.where(f"doc_id % 2 = {k}").agg(F.sum("taken") / F.sum("size")).first()[0] for k in (0, 1))
    assert good > 2 * bad > 0
    assert mix(docs.where("size > 100000")).count() == 0


def test_given_documents(spark, small):
    rows = mixed_documents(spark, small)
    total = rows.agg(F.sum("size"), F.sum("taken"), F.count("*")).first()
    assert total[2] == spark.read.parquet(f"{small}/documents.parquet").count()
    assert abs(total[1] - 1.5 * total[0]) <= 30
    text = spark.createDataFrame([("a b  c\x0b d\n",), ("",), (None,)], "t string")
    assert [r[0] for r in text.select(word_count(F.col("t"))).collect()] == [3, 0, 0]
