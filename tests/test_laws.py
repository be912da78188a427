"""Laws of composite jobs on the smallest tables."""

import math
import os

import pandas as pd

from farelens.plans import modelling, profiling, requests


def test_profile_is_the_union_of_its_parts(spark, sf0001):
    prof = {(r.section, r.column_name, r.statistic): r.value for r in profiling.exploration_profile(spark, sf0001).collect()}
    for r in profiling.table_info(spark, sf0001).collect():
        assert prof[("info", r.column_name, "non_null")] == r.non_null
        assert prof[("info", "*", "rows")] == r.row_count and prof[("info", "*", "columns")] == r.column_count
    for r in profiling.null_counts(spark, sf0001).collect():
        assert prof[("nulls", r.column_name, "null_count")] == r.null_count
    for r in profiling.describe_numeric(spark, sf0001).collect():
        for stat in ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]:
            assert prof[("describe", r.column_name, stat)] == (None if r[stat] is None else float(r[stat]))
    assert prof[("duplicates", "*", "duplicate_rows")] == profiling.duplicate_count(spark, sf0001).first().duplicate_rows


def test_assembled_arrays_have_one_slot_per_category(spark, sf0001):
    names = [r.name for r in modelling.feature_names(spark, sf0001).orderBy("position").collect()]
    rows = modelling.assemble_features(spark, sf0001).collect()
    blocks = {}
    for i, n in enumerate(names[3:], start=3):
        col = next(c for c in ["airline", "from_airport", "to_airport", "cabin", "departure_period", "arrival_period"]
                   if n.startswith(c + "_"))
        blocks.setdefault(col, []).append(i)
    for r in rows:
        assert len(r.features) == len(names)
        for idx in blocks.values():
            assert sum(r.features[i] for i in idx) <= 1.0


def _rows(df):
    def clean(v):
        return None if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(clean(v) for v in r) for r in df.collect()), key=lambda r: r[0])


def test_leakage_report_agrees_with_its_parts(spark, sf0001):
    from farelens.plans import exploration as X

    got = {(r.check, r.subject): (r.value, r.flagged) for r in X.leakage_report(spark, sf0001).collect()}
    targets = {r.column_name: r.r for r in X.target_correlations(spark, sf0001).collect()}
    pairs = {f"{r.col_a}|{r.col_b}": r.r for r in X.collinear_pairs(spark, sf0001).collect()}
    route = {r.pair: r.r for r in X.pair_correlation(spark, sf0001).collect()}["route_frequency|price"]
    assert {s for c, s in got if c == "target_corr"} == set(targets)
    assert all(abs(got[("target_corr", c)][0] - v) < 1e-12 for c, v in targets.items())
    assert {s for c, s in got if c == "collinear"} == set(pairs)
    assert abs(got[("route_corr", "route_frequency")][0] - route) < 1e-12
    assert got[("derived", "price_per_hour")] == (None, True)
    card = {r.column_name: r.distinct_values for r in profiling.column_cardinality(spark, sf0001).collect()}
    assert all(got[("cardinality", c)][0] == card[c] for c in ["airline", "from_airport", "to_airport", "cabin"])
