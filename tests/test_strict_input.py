"""Input that looks valid at first sight, and statistics of constant columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import dashboard
from marquee.sources import landed

DAY = dt.date(2026, 6, 30)


@pytest.mark.parametrize("body, complete", [
    ('{"id":1}', True), (' {"id":1}\n', True), ('{"id":1}\t', True), ("{}", True),
    ('{"id":1}{"id":2}', False), ('{"id":1} x}', False), ('{"id":1},{"id":2}', False), ('{"id":1', False),
    ("[1]", False), ("", False), (None, False)])
def test_complete_object(spark, body, complete):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(landed.is_complete_object(F.col("body"))).first()[0] is complete


def test_money_in_exponent_form_is_kept(spark):
    rows = [(1, 7, dt.datetime(2026, 1, 1), 200, '{"id": 7, "budget": 1.0e6, "revenue": 9007199254740993, "runtime": 90.0}')]
    payloads = spark.createDataFrame(rows, "fetch_id long, movie_id long, fetched_at timestamp, http_status int, body string")
    row = landed.flatten_details(payloads).first()
    assert (row.id, row.budget, row.revenue, row.runtime) == (7, 1_000_000, 9007199254740993, 90)


@pytest.mark.parametrize("line", ['{"id":1} garbage', '{"id":1}{"id":2}', ""])
def test_export_line_with_more_than_one_object_fails(spark, line):
    exports = spark.createDataFrame([(landed.export_file_name(DAY), 1, line)], "file_name string, line_no long, line string")
    with pytest.raises(Exception):
        landed.read_id_export(exports, DAY).collect()


def test_date_with_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2021-02-03\n",), ("2021-02-03",)], "d string")
    assert [r[0] for r in df.select(C.strict_date(F.col("d"))).collect()] == [None, dt.date(2021, 2, 3)]


@pytest.mark.parametrize("n", [2, 57, 196])
def test_constant_rating_has_no_trend(spark, n):
    df = spark.range(0, n, 1, 4).select(F.lit(7.3).alias("vote_average"), F.rand(1).alias("roi"))
    row = dashboard.rating_roi_trend(df).first()
    assert (row.slope, row.correlation, row.n) == (None, None, n)


def test_ratios_of_the_whole_portfolio(spark):
    df = spark.createDataFrame([(10, 20, 10, 1.0), (30, 60, 30, 3.0)], "net_profit long, revenue long, budget long, popularity double")
    assert tuple(dashboard.portfolio_ratios(df, by=()).first()) == (1.0, 0.5, 2.0, 2)
