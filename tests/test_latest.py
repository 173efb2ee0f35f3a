"""Latest-date rows found date by date."""

from pyspark.sql import functions as F

from patrimonia.operators.portfolio import PORTFOLIO_COLUMNS, portfolio_current
from patrimonia.plans.latest import feed_dates, latest_positions
from patrimonia.schemas import INTL_RAW, LOCAL_RAW
from tests.helpers import canonical


def positions(spark, days):
    """Made-up positions, one for each day of January 2024."""
    cells = {"ingestion_year": "2024", "ingestion_month": "1"}
    rows = spark.createDataFrame([(d,) for d in days], "ingestion_day string")
    for name in PORTFOLIO_COLUMNS:
        if name != "ingestion_day":
            rows = rows.withColumn(name, F.lit(cells.get(name, "x")))
    return rows.select(*PORTFOLIO_COLUMNS)


def dates(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "day string").select(F.to_date("day").alias("fecha"))


def test_dates_without_rows_are_passed_over(spark):
    total = positions(spark, ["5", "7.0", "7", None, "40"])
    got = latest_positions(total, dates(spark, "2024-01-05", "2024-01-31", "2024-01-07", "2024-01-30"))
    assert [r.ingestion_day for r in got.orderBy("ingestion_day").collect()] == ["7", "7.0"]
    assert canonical(got.collect()) == canonical(portfolio_current(total).collect())


def test_no_dates_give_no_rows(spark):
    undated = positions(spark, [None, "40"])
    empty = feed_dates(spark.createDataFrame([], LOCAL_RAW), spark.createDataFrame([], INTL_RAW))
    assert empty.count() == 0
    got = latest_positions(undated, empty)
    assert got.columns == PORTFOLIO_COLUMNS and got.count() == 0
