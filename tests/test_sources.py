"""First available source and offer CSV reading."""

import pytest

from farelens.sources.first_available import read_first_available


def test_reads_first_existing_candidate_with_typed_columns(spark, tmp_path):
    # A made-up offer export, columns in a different order than the table.
    csv = tmp_path / "offers.csv"
    csv.write_text(
        "price,flight_id,airline,from_airport,to_airport,departure_time,arrival_time,duration_minutes,stops,cabin,available_seats\n"
        'NA,7,"Air, Ltd.",AAA,BBB,08:05,10:00,120.0,1,Economy,5\n'
        "99.5,8,X,AAA,BBB,8:05,10:00,abc,0, Business,\n"
    )
    df = read_first_available(spark, [str(tmp_path / "missing.csv"), str(csv), str(tmp_path / "other.parquet")])
    rows = {r.flight_id: r for r in df.collect()}
    assert rows[7].price is None and rows[7].duration_minutes == 120 and rows[7].departure_time == "08:05"
    assert rows[7].airline == "Air, Ltd."
    assert rows[8].price == 99.5 and rows[8].duration_minutes is None and rows[8].cabin == " Business"
    assert rows[8].available_seats is None


def test_fails_when_nothing_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_first_available(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.parquet")])


def test_parquet_candidate(spark, sf0001):
    df = read_first_available(spark, [f"{sf0001}/nothing.parquet", f"{sf0001}/flight_offers.parquet"])
    assert "flight_id" in df.columns and df.count() > 0
