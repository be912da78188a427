"""Cleaning, feed reconciliation, quote comparison, drift and the leaderboard of ranked features."""

import pytest
from pyspark.sql import functions as F

from farelens.operators import cleaning
from farelens.plans import cleaning as cleaning_jobs

from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_offers_match_sql_and_stay_clean(spark, folder, request):
    data = request.getfixturevalue(folder)
    clean = cleaning_jobs.clean_offers(spark, data)
    assert_same_rows(clean, duck(data), cleaning_jobs.CLEAN_OFFERS_SQL)
    offers = spark.read.parquet(f"{data}/flight_offers.parquet")
    out = cleaning.quarantined_offers(offers).count()
    assert clean.agg(F.sum("copies")).first()[0] + out == offers.count()
    again = cleaning.clean_offers(clean.drop("copies"))
    assert again.drop("copies").exceptAll(clean.drop("copies")).count() == 0
