"""Load-and-clean jobs: raw feeds to final tables and published views.

Each final table is published atomically (see ``sources.warehouse``), so a
job stopped part way leaves every final table either at its previous
complete version or at the new one, and running the job again on the same
input gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrimonia.operators import portfolio as pf
from patrimonia.plans.cleaning import clean_intl, clean_local, cleaning_report
from patrimonia.schemas import ASSET_CATALOG_COLUMNS, BANK_CATALOG_COLUMNS, INTL_COLUMNS, LOCAL_COLUMNS
from patrimonia.schemas import RISK_CATALOG_COLUMNS
from patrimonia.sources.csv_files import delivery_lines
from patrimonia.sources.deliveries import load_csv_deliveries, loaded_table
from patrimonia.sources.tables import RawTables
from patrimonia.sources.warehouse import ensure_layers, publish

c = F.col

FINAL_TABLES = [
    "final.histo_macroactivos",
    "final.histo_internacional",
    "final.cat_perfil_riesgo",
    "final.catalogo_activos",
    "final.catalogo_banca",
]

# View name -> builder over the final tables, in publication order.
VIEW_NAMES = [
    "vw_portafolio_local",
    "vw_portafolio_internacional",
    "vw_portafolio_total",
    "vw_portafolio_actual",
    "vw_resumen_cliente",
    "vw_composicion_activos",
    "vw_composicion_pct",
    "vw_metricas_cliente",
]


def row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(tabla, filas) for each named table or view."""
    frames = [
        spark.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("filas")).select(F.lit(n).alias("tabla"), "filas")
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def portfolio_views(local: DataFrame, intl: DataFrame, risks: DataFrame, assets: DataFrame, banks: DataFrame):
    """The eight views over final tables, as (name, DataFrame) pairs."""
    labelled = pf.portfolio_local(local, assets, risks, banks)
    foreign = pf.portfolio_intl(intl)
    total = pf.portfolio_total(labelled, foreign)
    current = pf.portfolio_current(total)
    composition = pf.asset_composition(current)
    frames = [
        labelled,
        foreign,
        total,
        current,
        pf.client_summary(current),
        composition,
        pf.composition_pct(composition),
        pf.client_metrics(current),
    ]
    return list(zip(VIEW_NAMES, frames))


def register_views(spark: SparkSession, prefix: str = "final") -> DataFrame:
    """Publish the eight portfolio views over the final tables for ad hoc SQL;
    report each view's width and row count. Registering again replaces them."""
    t = {n.split(".", 1)[1]: spark.table(n) for n in FINAL_TABLES}
    views = portfolio_views(
        t["histo_macroactivos"], t["histo_internacional"], t["cat_perfil_riesgo"], t["catalogo_activos"],
        t["catalogo_banca"],
    )
    frames = []
    for name, df in views:
        df.createOrReplaceTempView(name)
        frames.append(
            spark.table(name)
            .agg(F.count(F.lit(1)).cast("bigint").alias("filas"))
            .select(F.lit(name).alias("vista"), F.lit(len(df.columns)).alias("columnas"), "filas")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_etl(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Raw feeds and catalogs to the five final tables and the eight views.

    Also writes the cleaning report (rows removed and casts that failed) to
    ``clean.reporte_limpieza``. Returns (tabla, filas) per final table.
    """
    ensure_layers(spark)
    local = publish(clean_local(raw.local.select(*LOCAL_COLUMNS)), "final", "histo_macroactivos")
    intl = publish(clean_intl(raw.intl.select(*INTL_COLUMNS)), "final", "histo_internacional")
    publish(raw.risks.select(*RISK_CATALOG_COLUMNS), "final", "cat_perfil_riesgo")
    publish(raw.assets.select(*ASSET_CATALOG_COLUMNS), "final", "catalogo_activos")
    publish(raw.banks.select(*BANK_CATALOG_COLUMNS), "final", "catalogo_banca")
    publish(cleaning_report(raw.local, raw.intl, local, intl), "clean", "reporte_limpieza")
    register_views(spark)
    return row_counts(spark, FINAL_TABLES)


def latest_catalog(rows: DataFrame, code: str, label: str) -> DataFrame:
    """One row per code: the one from the delivery whose name sorts last."""
    best = F.max(F.struct(c("entrega"), c("num_linea"), c(label).alias("_label")))
    return rows.groupBy(code).agg(best.alias("_b")).select(c("_b._label").alias(label), c(code))


def raw_tables_from_layer(spark: SparkSession, layer: str = "raw") -> RawTables:
    """The raw layer written by the delivery loader, as feeds and catalogs."""

    def t(name: str) -> DataFrame:
        return spark.table(f"{layer}.{loaded_table(name)}")

    risks = latest_catalog(t("cat_perfil_riesgo"), "cod_perfil_riesgo", "perfil_riesgo")
    return RawTables(
        local=t("historico_macroactivos").select(*LOCAL_COLUMNS),
        intl=t("historico_internacional").select(*INTL_COLUMNS),
        risks=risks.select(*RISK_CATALOG_COLUMNS),
        assets=latest_catalog(t("catalogo_activos"), "cod_activo", "activo").select(*ASSET_CATALOG_COLUMNS),
        banks=latest_catalog(t("catalogo_banca"), "cod_banca", "banca").select(*BANK_CATALOG_COLUMNS),
    )


def run_etl_from_csv(lines: DataFrame) -> DataFrame:
    """Delivered CSV lines to final tables and views in one job: load the
    deliveries into the raw layer, then run the ETL over the raw layer."""
    spark = lines.sparkSession
    ensure_layers(spark)
    load_csv_deliveries(lines).collect()
    return run_etl(spark, raw_tables_from_layer(spark))


def portfolio_history_store(total: DataFrame, name: str = "portafolio_historico") -> DataFrame:
    """Store the combined portfolio with its snapshot date, partitioned by
    date, replacing the whole table; returns the stored table."""
    return publish(pf.with_snapshot_date(total), "final", name, partition_by=["fecha"])


def run_etl_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The CSV job over delivery folders on storage (``<root>/<delivery>/*.csv``)."""
    return run_etl_from_csv(delivery_lines(spark, root))


def _etl_report_sql() -> str:
    chain = pf.portfolio_chain_sql()
    counts = [
        ("final.histo_macroactivos", "clean_local"),
        ("final.histo_internacional", "clean_intl"),
        ("final.cat_perfil_riesgo", "cat_perfil_riesgo"),
        ("final.catalogo_activos", "catalogo_activos"),
        ("final.catalogo_banca", "catalogo_banca"),
    ]
    return chain + "\n" + " UNION ALL ".join(
        f"SELECT '{name}' AS tabla, CAST(count(*) AS BIGINT) AS filas FROM {source}" for name, source in counts
    )


def _views_report_sql() -> str:
    sources = [
        ("vw_portafolio_local", 13, "v_local"),
        ("vw_portafolio_internacional", 11, "v_intl"),
        ("vw_portafolio_total", 11, "v_total"),
        ("vw_portafolio_actual", 11, "v_current"),
        ("vw_resumen_cliente", 4, "(SELECT DISTINCT id_sistema_cliente, moneda FROM v_current)"),
        ("vw_composicion_activos", 5,
         "(SELECT DISTINCT id_sistema_cliente, moneda, macroactivo, nombre_activo FROM v_current)"),
        ("vw_composicion_pct", 6,
         "(SELECT DISTINCT id_sistema_cliente, moneda, macroactivo, nombre_activo FROM v_current)"),
        ("vw_metricas_cliente", 11, "(SELECT DISTINCT id_sistema_cliente FROM v_current)"),
    ]
    return pf.portfolio_chain_sql() + "\n" + " UNION ALL ".join(
        f"SELECT '{name}' AS vista, {width} AS columnas, CAST(count(*) AS BIGINT) AS filas FROM {src} AS s"
        for name, width, src in sources
    )


# DuckDB statements of the ETL report and the view report over the raw tables.
RUN_ETL_SQL = _etl_report_sql()
REGISTER_VIEWS_SQL = _views_report_sql()
