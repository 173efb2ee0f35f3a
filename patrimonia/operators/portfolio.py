"""Portfolio views over the final local and foreign tables.

Local rows are labelled from the three catalogs (fixed-size dimensions that
the planner broadcasts by size), foreign rows are put in the same
shape, and the union is the combined portfolio. The latest-date views keep
the rows on the single greatest snapshot date found across both currencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrimonia.functions.dates import snapshot_date
from patrimonia.functions.numbers import rounded_share, share
from patrimonia.operators.cleaning import CLEAN_INTL_SQL, TYPED_LOCAL_SELECT_SQL, local_chain_sql
from patrimonia.schemas import SUM_AMOUNT

c = F.col

LOCAL_CURRENCY = "COP"
FOREIGN_CURRENCY = "USD"

PORTFOLIO_COLUMNS = [
    "id_sistema_cliente",
    "cod_activo",
    "nombre_activo",
    "macroactivo",
    "valor",
    "moneda",
    "perfil_riesgo",
    "banca",
    "ingestion_year",
    "ingestion_month",
    "ingestion_day",
]

LOCAL_VIEW_COLUMNS = [
    "id_sistema_cliente",
    "cod_activo",
    "nombre_activo",
    "macroactivo",
    "valor",
    "moneda",
    "cod_perfil",
    "perfil_riesgo",
    "cod_banca",
    "banca",
    "ingestion_year",
    "ingestion_month",
    "ingestion_day",
]


def with_snapshot_date(df: DataFrame, name: str = "fecha") -> DataFrame:
    """Add the snapshot date built from the three ingestion parts."""
    return df.withColumn(name, snapshot_date(c("ingestion_year"), c("ingestion_month"), c("ingestion_day")))


def snapshot_date_table(*feeds: DataFrame) -> DataFrame:
    """Distinct (year, month, day) triples of the feeds with their date."""
    parts = ["ingestion_year", "ingestion_month", "ingestion_day"]
    triples = feeds[0].select(*parts)
    for feed in feeds[1:]:
        triples = triples.unionByName(feed.select(*parts))
    return with_snapshot_date(triples.distinct())


def portfolio_local(local: DataFrame, assets: DataFrame, risks: DataFrame, banks: DataFrame) -> DataFrame:
    """Local rows labelled from the catalogs; unknown asset codes drop out.

    The catalogs are code lists of fixed size; the planner broadcasts them
    from their measured size (under ``spark.sql.autoBroadcastJoinThreshold``),
    so the position rows are never shuffled for these joins.
    """
    asset_names = assets.select("cod_activo", c("activo").alias("nombre_activo"))
    risk_labels = risks.select(c("cod_perfil_riesgo").alias("cod_perfil"), c("perfil_riesgo"))
    bank_labels = banks.select("cod_banca", "banca")
    rows = (
        local.join(asset_names, "cod_activo", "inner")
        .join(risk_labels, "cod_perfil", "left")
        .join(bank_labels, "cod_banca", "left")
    )
    return rows.select(
        "id_sistema_cliente",
        "cod_activo",
        "nombre_activo",
        "macroactivo",
        c("aba").alias("valor"),
        F.lit(LOCAL_CURRENCY).alias("moneda"),
        "cod_perfil",
        "perfil_riesgo",
        "cod_banca",
        "banca",
        "ingestion_year",
        "ingestion_month",
        "ingestion_day",
    )


def portfolio_intl(intl: DataFrame) -> DataFrame:
    """Foreign rows in the shared shape: ticker as code, market value as value."""
    none = F.lit(None).cast("string")
    return intl.select(
        "id_sistema_cliente",
        c("simbol").alias("cod_activo"),
        "nombre_activo",
        none.alias("macroactivo"),
        c("valor_mercado").alias("valor"),
        F.lit(FOREIGN_CURRENCY).alias("moneda"),
        none.alias("perfil_riesgo"),
        none.alias("banca"),
        "ingestion_year",
        "ingestion_month",
        "ingestion_day",
    )


def portfolio_total(local_view: DataFrame, intl_view: DataFrame) -> DataFrame:
    """Bag union of both currencies on the eleven shared columns."""
    return local_view.select(*PORTFOLIO_COLUMNS).unionByName(intl_view.select(*PORTFOLIO_COLUMNS))


def portfolio_current(total: DataFrame) -> DataFrame:
    """Rows on the greatest non-NULL snapshot date across all rows.

    The latest date is a scalar subquery evaluated once; rows with a NULL date
    never equal it, and an input without dates gives no rows.
    """
    dated = with_snapshot_date(total, "_fecha")
    latest = dated.agg(F.max("_fecha")).scalar()
    return dated.where(c("_fecha") == latest).select(*PORTFOLIO_COLUMNS)


def client_summary(current: DataFrame) -> DataFrame:
    """Distinct asset names and total value per client and currency."""
    return current.groupBy("id_sistema_cliente", "moneda").agg(
        F.count_distinct("nombre_activo").alias("num_activos"),
        F.sum("valor").cast(SUM_AMOUNT).alias("total_portafolio"),
    )


def asset_composition(current: DataFrame) -> DataFrame:
    """Summed value per client, currency, class and asset name (NULL a group)."""
    return current.groupBy("id_sistema_cliente", "moneda", "macroactivo", "nombre_activo").agg(
        F.sum("valor").cast(SUM_AMOUNT).alias("valor")
    )


def composition_pct(composition: DataFrame) -> DataFrame:
    """Each asset's share of the client's total in that currency, 2 decimals.

    The window runs over already aggregated rows, one per asset of a client,
    so its partitions stay small even for a very large client.
    """
    w = Window.partitionBy("id_sistema_cliente", "moneda")
    total = F.sum("valor").over(w)
    return composition.select(
        "id_sistema_cliente",
        "moneda",
        "macroactivo",
        "nombre_activo",
        "valor",
        rounded_share(c("valor"), total).alias("pct_portafolio"),
    )


def client_metrics(current: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Ten latest-date metrics per client in one aggregation. With rows of
    several dates, ``by`` names further columns to group by.

    Pesos and dollars are added without conversion in aum_total. The two
    percentages are unrounded and NULL when the total is 0 or NULL; the modal
    labels ignore NULL and break ties to the lowest value.
    """
    v = c("valor")
    metrics = current.groupBy(*by, "id_sistema_cliente").agg(
        F.coalesce(F.sum(F.when(c("moneda") == LOCAL_CURRENCY, v)), F.lit(0)).cast(SUM_AMOUNT).alias("aum_cop"),
        F.coalesce(F.sum(F.when(c("moneda") == FOREIGN_CURRENCY, v)), F.lit(0)).cast(SUM_AMOUNT).alias("aum_usd"),
        F.sum(v).cast(SUM_AMOUNT).alias("aum_total"),
        F.count_distinct("nombre_activo").alias("num_activos"),
        F.count_distinct("macroactivo").alias("num_macroactivos"),
        F.count_distinct("moneda").alias("num_monedas"),
        F.max(v).alias("_mayor"),
        F.mode("perfil_riesgo", True).alias("perfil_riesgo"),
        F.mode("banca", True).alias("banca"),
    )
    return metrics.select(
        *by,
        "id_sistema_cliente",
        "aum_cop",
        "aum_usd",
        "aum_total",
        "num_activos",
        "num_macroactivos",
        "num_monedas",
        share(c("_mayor"), c("aum_total")).alias("pct_mayor_posicion"),
        share(c("aum_usd"), c("aum_total")).alias("pct_exposicion_usd"),
        "perfil_riesgo",
        "banca",
    )


def catalog_coverage(local: DataFrame, assets: DataFrame, risks: DataFrame, banks: DataFrame) -> DataFrame:
    """Per snapshot date of the final local rows: rows and value whose asset
    code is in no catalog row (they drop out of the labelled view), and rows
    whose risk or bank code has no label.

    The catalogs are reduced to their distinct codes and joined by the
    planner's size-based broadcast; one aggregation per date follows.
    """
    asset_codes = assets.select(c("cod_activo").alias("_a")).distinct()
    risk_codes = risks.select(c("cod_perfil_riesgo").alias("_r")).distinct()
    bank_codes = banks.select(c("cod_banca").alias("_b")).distinct()
    rows = (
        with_snapshot_date(local)
        .join(asset_codes, c("cod_activo") == c("_a"), "left")
        .join(risk_codes, c("cod_perfil") == c("_r"), "left")
        .join(bank_codes, c("cod_banca") == c("_b"), "left")
    )
    missing_asset = c("_a").isNull()
    return rows.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(missing_asset).alias("sin_activo"),
        F.coalesce(F.sum(F.when(missing_asset, c("aba"))), F.lit(0)).cast(SUM_AMOUNT).alias("valor_sin_activo"),
        F.count_if(c("_r").isNull()).alias("sin_perfil"),
        F.count_if(c("_b").isNull()).alias("sin_banca"),
    )


# DuckDB statements over the raw tables and catalogs that state what the
# views return. Each is a chain of named steps ending in a SELECT.
_SNAPSHOT_SQL = """TRY_CAST(try_strptime(ingestion_year || '-' || lpad(split_part(ingestion_month, '.', 1), 2, '0')
    || '-' || lpad(split_part(ingestion_day, '.', 1), 2, '0'), '%Y-%m-%d') AS DATE)"""
# Year text must be four digits for the date to parse the same in both engines.
SNAPSHOT_DATE_SQL_EXPR = (
    f"CASE WHEN regexp_matches(ingestion_year, '^[0-9]{{4}}$') THEN {_SNAPSHOT_SQL} END"
)

SNAPSHOT_DATES_OF_TRIPLES_SQL = f"""SELECT ingestion_year, ingestion_month, ingestion_day, {SNAPSHOT_DATE_SQL_EXPR} AS fecha
FROM (SELECT DISTINCT ingestion_year, ingestion_month, ingestion_day FROM (
    SELECT ingestion_year, ingestion_month, ingestion_day FROM historico_macroactivos
    UNION ALL SELECT ingestion_year, ingestion_month, ingestion_day FROM historico_internacional) AS parts) AS triples"""

_LOCAL_VIEW_SQL = """SELECT l.id_sistema_cliente, l.cod_activo, a.activo AS nombre_activo, l.macroactivo,
    l.aba AS valor, 'COP' AS moneda, l.cod_perfil, r.perfil_riesgo, l.cod_banca, b.banca,
    l.ingestion_year, l.ingestion_month, l.ingestion_day
    FROM clean_local AS l JOIN catalogo_activos AS a ON l.cod_activo = a.cod_activo
    LEFT JOIN cat_perfil_riesgo AS r ON l.cod_perfil = r.cod_perfil_riesgo
    LEFT JOIN catalogo_banca AS b ON l.cod_banca = b.cod_banca"""
_INTL_VIEW_SQL = """SELECT id_sistema_cliente, simbol AS cod_activo, nombre_activo, CAST(NULL AS VARCHAR) AS macroactivo,
    valor_mercado AS valor, 'USD' AS moneda, CAST(NULL AS VARCHAR) AS perfil_riesgo, CAST(NULL AS VARCHAR) AS banca,
    ingestion_year, ingestion_month, ingestion_day FROM clean_intl"""
_COLS = ", ".join(PORTFOLIO_COLUMNS)


def portfolio_chain_sql() -> str:
    """WITH-clause body defining clean_local, clean_intl, the views v_local,
    v_intl, v_total, v_current and the per-row snapshot dates."""
    return (
        local_chain_sql("filled_code")
        + f",\nclean_local AS ({TYPED_LOCAL_SELECT_SQL}),\nclean_intl AS ({CLEAN_INTL_SQL}),\n"
        + f"v_local AS ({_LOCAL_VIEW_SQL}),\nv_intl AS ({_INTL_VIEW_SQL}),\n"
        + f"v_total AS (SELECT {_COLS} FROM v_local UNION ALL SELECT {_COLS} FROM v_intl),\n"
        + f"v_dated AS (SELECT *, {SNAPSHOT_DATE_SQL_EXPR} AS fecha FROM v_total),\n"
        + f"v_current AS (SELECT {_COLS} FROM v_dated WHERE fecha = (SELECT max(fecha) FROM v_dated))"
    )


PORTFOLIO_LOCAL_SQL = portfolio_chain_sql() + "\nSELECT * FROM v_local"
PORTFOLIO_INTL_SQL = portfolio_chain_sql() + "\nSELECT * FROM v_intl"
PORTFOLIO_TOTAL_SQL = portfolio_chain_sql() + "\nSELECT * FROM v_total"
PORTFOLIO_CURRENT_SQL = portfolio_chain_sql() + "\nSELECT * FROM v_current"
PORTFOLIO_HISTORY_SQL = portfolio_chain_sql() + "\nSELECT * FROM v_dated"
CLIENT_SUMMARY_SQL = portfolio_chain_sql() + """
SELECT id_sistema_cliente, moneda, count(DISTINCT nombre_activo) AS num_activos,
    CAST(sum(valor) AS DECIMAL(38,4)) AS total_portafolio FROM v_current GROUP BY id_sistema_cliente, moneda"""
_COMPOSITION_SQL = """SELECT id_sistema_cliente, moneda, macroactivo, nombre_activo,
    CAST(sum(valor) AS DECIMAL(38,4)) AS valor FROM v_current
    GROUP BY id_sistema_cliente, moneda, macroactivo, nombre_activo"""
ASSET_COMPOSITION_SQL = portfolio_chain_sql() + "\n" + _COMPOSITION_SQL
# Exact half-away-from-zero rounding of 100 * valor / total on 128-bit integers.
COMPOSITION_PCT_SQL = portfolio_chain_sql() + f""",
comp AS ({_COMPOSITION_SQL}),
with_total AS (SELECT *, sum(valor) OVER (PARTITION BY id_sistema_cliente, moneda) AS total FROM comp),
scaled AS (SELECT *, CAST(abs(valor) * 10000 AS HUGEINT) AS p, CAST(abs(total) * 10000 AS HUGEINT) AS w FROM with_total)
SELECT id_sistema_cliente, moneda, macroactivo, nombre_activo, valor,
    CASE WHEN total <> 0 AND valor IS NOT NULL THEN CAST(CAST(sign(valor) * sign(total) * ((p * 20000 + w) // (2 * w))
        AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS pct_portafolio
FROM scaled"""
# Two CTEs, m and metrics, appended to the portfolio chain.
CLIENT_METRICS_CTES = """m AS (SELECT id_sistema_cliente,
    CAST(coalesce(sum(CASE WHEN moneda = 'COP' THEN valor END), 0) AS DECIMAL(38,4)) AS aum_cop,
    CAST(coalesce(sum(CASE WHEN moneda = 'USD' THEN valor END), 0) AS DECIMAL(38,4)) AS aum_usd,
    CAST(sum(valor) AS DECIMAL(38,4)) AS aum_total,
    count(DISTINCT nombre_activo) AS num_activos, count(DISTINCT macroactivo) AS num_macroactivos,
    count(DISTINCT moneda) AS num_monedas, max(valor) AS mayor,
    mode() WITHIN GROUP (ORDER BY perfil_riesgo) AS perfil_riesgo,
    mode() WITHIN GROUP (ORDER BY banca) AS banca
    FROM v_current GROUP BY id_sistema_cliente),
metrics AS (SELECT id_sistema_cliente, aum_cop, aum_usd, aum_total, num_activos, num_macroactivos, num_monedas,
    CASE WHEN aum_total <> 0 THEN CAST(mayor AS DOUBLE) / CAST(aum_total AS DOUBLE) * 100 END AS pct_mayor_posicion,
    CASE WHEN aum_total <> 0 THEN CAST(aum_usd AS DOUBLE) / CAST(aum_total AS DOUBLE) * 100 END AS pct_exposicion_usd,
    perfil_riesgo, banca FROM m)"""
CLIENT_METRICS_SQL = portfolio_chain_sql() + ",\n" + CLIENT_METRICS_CTES + "\nSELECT * FROM metrics"
CATALOG_COVERAGE_SQL = portfolio_chain_sql() + f"""
SELECT fecha, count(*) AS filas,
    count(*) FILTER (WHERE a.cod_activo IS NULL) AS sin_activo,
    CAST(coalesce(sum(CASE WHEN a.cod_activo IS NULL THEN l.aba END), 0) AS DECIMAL(38,4)) AS valor_sin_activo,
    count(*) FILTER (WHERE r.cod_perfil_riesgo IS NULL) AS sin_perfil,
    count(*) FILTER (WHERE b.cod_banca IS NULL) AS sin_banca
FROM (SELECT *, {SNAPSHOT_DATE_SQL_EXPR} AS fecha FROM clean_local) AS l
LEFT JOIN (SELECT DISTINCT cod_activo FROM catalogo_activos) AS a ON l.cod_activo = a.cod_activo
LEFT JOIN (SELECT DISTINCT cod_perfil_riesgo FROM cat_perfil_riesgo) AS r ON l.cod_perfil = r.cod_perfil_riesgo
LEFT JOIN (SELECT DISTINCT cod_banca FROM catalogo_banca) AS b ON l.cod_banca = b.cod_banca
GROUP BY fecha"""
