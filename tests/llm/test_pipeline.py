"""Stages of the corpus pipeline on tables in memory; the texts are made up for the test."""

import corpus_pipeline as pipeline
from farelens.llm.tables import hot_lookup
from farelens.llm.toxicity import train_toxicity

SCHEMA = "doc_id long, text string, source string, file string, row long, `a.b` int"
LONG = " ".join(f"w{k}" for k in range(60))


def ids(found):
    return sorted((r["doc_id"] for r in found.collect()), key=lambda k: (k is None, k))


def table(spark, texts):
    return spark.createDataFrame([(k, t, "s", "f", 7, 1) for k, t in texts], SCHEMA)


def test_copies_go_from_tables_in_memory(spark):
    docs = table(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "b"), (5, "c")])
    kept = pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [2, 4, 5, None]
    assert {tuple(r)[2:] for r in kept.collect()} == {("s", "f", 7, 1)}
    assert ids(pipeline.drop_copies(spark, docs.unionByName(docs), "")) == [2, 4, 5, None]
    assert ids(pipeline.drop_copies(spark, docs.limit(0), "")) == []


def test_near_copies_go_from_tables_in_memory(spark):
    docs = table(spark, [(1, LONG), (2, LONG + " end"), (2, LONG), (3, None), (4, ""), (5, "other words stand here alone")])
    kept = pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [1, 3, 4, 5]
    assert ids(pipeline.drop_near_copies(spark, docs.limit(0), "")) == []


def test_leaks_go_and_the_rest_is_packed(spark, tmp_path):
    spark.createDataFrame([(1, LONG), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [(1, f"before {LONG} after"), (2, "clean " * 40), (3, None), (3, None)])
    kept = pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and ids(kept) == [2, 3, 3]
    assert ids(pipeline.pack_sequences(spark, kept, "")) == [2, 3, 3]


def test_hot_keys_find_their_group_once(spark):
    rows = spark.createDataFrame([(0 if k % 2 else k, k) for k in range(4000)] + [(None, -1)], "key long, value long")
    groups = rows.where("key IS NOT NULL").groupBy("key").count()
    found = hot_lookup(rows, groups, "key", "count", 4001)
    assert sorted(r["value"] for r in found.collect()) == list(range(4000))


def test_labels_that_only_confirm_are_enough(spark):
    toxic = lambda k: k % 10 == 0
    rows = [(k, f"word{'abcdefghij'[k % 7] * 5} plain talk {'grumblefoo' if toxic(k) else 'weather'}") for k in range(1500)]
    labels = spark.createDataFrame([(k, 1) for k in range(0, 1500, 20)], "doc_id long, toxic int")
    model = train_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels, prior=0.1)
    assert model.score("such grumblefoo") > 0.7 > 0.3 > model.score("such weather")
