"""Codebooks and codes against plain loops over all parts and entries."""

import hashlib
import math

import numpy as np
import pytest

from farelens.llm.vector_codes import compressed_embeddings, encode, fit_codebooks


def plain_codes(rows, parts, count, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    vectors = np.array([v for _, v in kept])
    cut = np.split(vectors, parts, axis=1)
    books = [c[:count].copy() for c in cut]
    for step in range(rounds + 1):
        distances = [((c[:, None] - b[None]) ** 2).sum(axis=2) for c, b in zip(cut, books)]
        codes = [d.argmin(axis=1) for d in distances]
        if step < rounds:
            for c, b, own in zip(cut, books, codes):
                for e in set(own):
                    b[e] = c[own == e].sum(axis=0) // (own == e).sum()
    errors = sum(d.min(axis=1) for d in distances)
    text = ",".join(str(x) for b in books for x in b.ravel().tolist())
    return sorted((i, "".join(f"{c[k]:02x}" for c in codes), int(errors[k])) for k, (i, _) in enumerate(kept)), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_vectors_match_plain_loops(spark, small, folder):
    data = small.replace("sf0.001", folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want, checksum = plain_codes(rows, 16, 64, 2)
    got = compressed_embeddings(spark, data).collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got) == want
    assert {r["codebooks_sha256"] for r in got} == {checksum}
    label = {i: k for i, _, k in rows}
    sums = {k: sum(r["error"] for r in got if label[r["vec_id"]] == k) for k in set(label.values())}
    assert all(r["label_error"] == sums[label[r["vec_id"]]] for r in got)


def test_odd_vectors(spark):
    """Ties, equal vectors, fewer vectors than entries, values to leave out."""
    nan, inf = float("nan"), float("inf")
    rows = [(k, [k % 3 / 2, -0.001, 5000.0, 0.0], None) for k in range(7)]
    rows += [(20, None, 1), (21, [1.0, None, 0.0, 0.0], 1), (22, [nan, 0.0, 0.0, 0.0], 1), (23, [inf, 0.0, 0.0, 0.0], 1)]
    rows += [(24, [1e30, 0.0, 0.0, 0.0], 1), (25, [1.0], 1), (26, [], 1), rows[3]]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>, label int")
    books = fit_codebooks(vectors, parts=2, entries=64)
    want, checksum = plain_codes([rows[k] for k in [*range(7), 14]], 2, 64, 2)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in encode(vectors, books).collect()) == want and books.sha256() == checksum
    none = vectors.where("id > 90")
    assert encode(none, fit_codebooks(none)).count() == 0
