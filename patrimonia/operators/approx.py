"""Approximate summaries with stated error bounds.

Distinct clients use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge per-task
sketches, so no group is collected in one place. Frequent values use the
mergeable frequent-items summary of ``DataFrame.freqItems``, which bounds
the candidate set by the support, then count the candidates exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrimonia.functions.text import is_missing
from patrimonia.operators.portfolio import with_snapshot_date
from patrimonia.operators.profiling import REVIEWED_COLUMNS, reviewed_cells

c = F.col

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantiles of client AUM reported by default, and the sketch accuracy
# (rank error at most 1 / accuracy of the row count).
AUM_QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000
# A value is reported when its count reaches this share of the column's
# filled cells; the candidate support sits below it.
FREQUENT_SHARE = 0.0095
CANDIDATE_SUPPORT = 0.009


def approx_distinct_clients(total: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct clients per snapshot date and currency."""
    dated = with_snapshot_date(total)
    return dated.groupBy("fecha", "moneda").agg(
        F.approx_count_distinct("id_sistema_cliente", rsd).cast("bigint").alias("clientes_aprox")
    )


def approx_aum_quantiles(
    metrics: DataFrame, quantiles: list[float] = AUM_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per quantile of non-NULL client AUM; NULL values when empty."""
    values = metrics.where(c("aum_total").isNotNull()).select(c("aum_total").cast("double").alias("v"))
    est = values.agg(F.percentile_approx("v", quantiles, accuracy).alias("p"))
    rows = F.array(
        *[F.struct(F.lit(q).cast("double").alias("q"), F.element_at("p", i + 1).alias("valor")) for i, q in
          enumerate(quantiles)]
    )
    return est.select(F.explode(rows).alias("r")).select("r.q", "r.valor")


def approx_value_counts(
    tables: dict[str, DataFrame],
    columns: dict[str, list[str]] = REVIEWED_COLUMNS,
    share: float = FREQUENT_SHARE,
    support: float = CANDIDATE_SUPPORT,
) -> DataFrame:
    """Values whose count reaches ``share`` of the column's filled cells.

    A frequent-items pass over the filled cells of each column returns at most
    about 1 / support candidates, a superset of the frequent values. The
    candidates, a table of proven small size, are broadcast and counted
    exactly in one more pass.
    """
    frames = []
    for name, cols in columns.items():
        df = tables[name].select(*[F.when(~is_missing(c(x)), c(x)).alias(x) for x in cols])
        filled = df.agg(*[F.count(c(x)).alias(x) for x in cols]).first()
        for x in (x for x in cols if filled[x] > 0):
            items = df.select(x).where(c(x).isNotNull()).freqItems([x], support).first()
            frames.append((name, x, filled[x], items[f"{x}_freqItems"]))
    spark = next(iter(tables.values())).sparkSession
    schema = "tabla string, columna string, m bigint, valor string"
    candidates = spark.createDataFrame([(t, col, m, v) for t, col, m, vals in frames for v in vals], schema)
    counted = (
        reviewed_cells(tables, columns)
        .join(F.broadcast(candidates), ["tabla", "columna", "valor"], "inner")
        .groupBy("tabla", "columna", "valor", "m")
        .agg(F.count(F.lit(1)).alias("frecuencia_aprox"))
    )
    return counted.where(c("frecuencia_aprox") >= c("m") * F.lit(share)).select(
        "tabla", "columna", "valor", "frecuencia_aprox"
    )
