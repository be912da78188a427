"""Every job that SQL can state exactly, against DuckDB over the same tables."""

import pytest

from farelens.plans import baselines, exploration, market, modelling, profiling, requests
from tests.compare import assert_same_rows, duck

CASES = [
    (profiling.table_info, profiling.TABLE_INFO_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    (profiling.duplicate_count, profiling.DUPLICATE_COUNT_SQL),
    (profiling.column_cardinality, profiling.COLUMN_CARDINALITY_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.category_domains, profiling.CATEGORY_DOMAINS_SQL),
    (profiling.top_categories, profiling.TOP_CATEGORIES_SQL),
    (profiling.preview_rows, profiling.PREVIEW_ROWS_SQL),
    (market.market_kpis, market.MARKET_KPIS_SQL),
    (market.route_count, market.ROUTE_COUNT_SQL),
    (market.route_sizes, market.ROUTE_SIZES_SQL),
    (market.avg_price_by_cabin, market.AVG_PRICE_BY_CABIN_SQL),
    (market.avg_price_by_stops, market.AVG_PRICE_BY_STOPS_SQL),
    (market.avg_price_by_period, market.AVG_PRICE_BY_PERIOD_SQL),
    (market.avg_price_by_clock_time, market.AVG_PRICE_BY_CLOCK_TIME_SQL),
    (market.median_price_by_clock_time, market.MEDIAN_PRICE_BY_CLOCK_TIME_SQL),
    (market.airline_cabin_price, market.AIRLINE_CABIN_PRICE_SQL),
    (market.top_airlines_by_price, market.TOP_AIRLINES_BY_PRICE_SQL),
    (market.route_fare_summary, market.ROUTE_FARE_SUMMARY_SQL),
    (market.carrier_route_share, market.CARRIER_ROUTE_SHARE_SQL),
    (market.market_dashboard, market.MARKET_DASHBOARD_SQL),
    (market.similar_flights, market.SIMILAR_FLIGHTS_SQL),
    (exploration.processed_flights_build, exploration.PROCESSED_FLIGHTS_BUILD_SQL),
    (exploration.route_frequency, exploration.ROUTE_FREQUENCY_SQL),
    (exploration.airport_labels, exploration.AIRPORT_LABELS_SQL),
    (exploration.feature_set_projection, exploration.FEATURE_SET_PROJECTION_SQL),
    (exploration.iqr_fences, exploration.IQR_FENCES_SQL),
    (exploration.iqr_outliers, exploration.IQR_OUTLIERS_SQL),
    (exploration.exploration_features, exploration.EXPLORATION_FEATURES_SQL),
    (exploration.correlation_matrix, exploration.CORRELATION_MATRIX_SQL),
    (exploration.pair_correlation, exploration.PAIR_CORRELATION_SQL),
    (exploration.target_correlations, exploration.TARGET_CORRELATIONS_SQL),
    (exploration.collinear_pairs, exploration.COLLINEAR_PAIRS_SQL),
    (exploration.capped_price_histogram, exploration.CAPPED_PRICE_HISTOGRAM_SQL),
    (exploration.price_histogram, exploration.PRICE_HISTOGRAM_SQL),
    (requests.airport_code_from_label, requests.AIRPORT_CODE_FROM_LABEL_SQL),
    (requests.duration_mismatch, requests.DURATION_MISMATCH_SQL),
    (requests.validate_requests, requests.VALIDATE_REQUESTS_SQL),
    (requests.quote_labels, requests.QUOTE_LABELS_SQL),
    (requests.similar_flights_batch, requests.SIMILAR_FLIGHTS_BATCH_SQL),
    (modelling.train_test_split, modelling.TRAIN_TEST_SPLIT_SQL),
    (modelling.rare_to_other_fitted, modelling.RARE_TO_OTHER_FITTED_SQL),
    (modelling.rare_to_other_self, modelling.RARE_TO_OTHER_SELF_SQL),
    (modelling.standard_scale, modelling.STANDARD_SCALE_SQL),
    (modelling.one_hot, modelling.ONE_HOT_SQL),
    (modelling.one_hot_drop_first, modelling.ONE_HOT_DROP_FIRST_SQL),
    (modelling.feature_names, modelling.FEATURE_NAMES_SQL),
    (modelling.assemble_features, modelling.ASSEMBLE_FEATURES_SQL),
    (modelling.linear_tree_features, modelling.LINEAR_TREE_FEATURES_SQL),
    (baselines.holdout_metrics_job, baselines.HOLDOUT_METRICS_SQL),
    (baselines.predicted_vs_actual, baselines.PREDICTED_VS_ACTUAL_SQL),
    (baselines.residuals, baselines.RESIDUALS_SQL),
    (baselines.residual_summary, baselines.RESIDUAL_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_scaled_tables(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql, tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql, tol=1e-9)
