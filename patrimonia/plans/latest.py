"""The combined portfolio on its latest date, without computing the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrimonia.operators.cleaning import drop_bad_coupon
from patrimonia.operators.portfolio import PORTFOLIO_COLUMNS, snapshot_date_table, with_snapshot_date
from patrimonia.operators.repair import repair_local_rows
from patrimonia.sources.warehouse import materialize


def feed_dates(local: DataFrame, intl: DataFrame) -> DataFrame:
    """The snapshot dates in two raw feeds after repair, in ``fecha``."""
    repaired = repair_local_rows(local).drop("ingestion_day").withColumnRenamed("new_ingestion_day", "ingestion_day")
    dates = snapshot_date_table(repaired, drop_bad_coupon(intl))
    return dates.where("fecha IS NOT NULL").select("fecha").distinct()


def latest_positions(total: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of ``total`` on its latest snapshot date, written once.

    ``dates`` holds every date that ``total`` can have in ``fecha``. Rows may
    have dropped out on the way, so the dates are tried from the latest on
    until one has rows; nearly always that is the first. Each try is a filter
    on one date, which the planner moves through the joins and deduplications
    of ``total`` to its sources. A table without dates gives no rows.
    """
    dated = with_snapshot_date(total)
    for row in dates.orderBy(F.desc("fecha")).toLocalIterator():
        current = materialize(dated.where(F.col("fecha") == F.lit(row.fecha)).select(*PORTFOLIO_COLUMNS), "portafolio_actual")
        if not current.isEmpty():
            return current
    return total.select(*PORTFOLIO_COLUMNS).limit(0)
