"""Warehouse jobs: layers, ETL, views, history store, catalog checks and
segmentation, checked against direct computations on the same tables."""

import pytest
from pyspark.sql import functions as F

from patrimonia.operators import portfolio as pf
from patrimonia.plans import etl
from patrimonia.plans import from_tables as ft
from patrimonia.plans.cleaning import clean_intl, clean_local
from patrimonia.sources.tables import RawTables, read_table
from patrimonia.sources.warehouse import layer_materialize
from tests.helpers import canonical, duck_connection


def _rows(df):
    return canonical([tuple(r) for r in df.collect()])


def test_layer_replaces_and_keeps_types(spark, small_folder):
    df = read_table(spark, small_folder, "historico_macroactivos")
    layer_materialize(df, "raw", "prueba_capa")
    again = layer_materialize(df, "raw", "prueba_capa")
    assert again.schema == df.schema
    assert _rows(again) == _rows(df)
    assert spark.table("raw.prueba_capa").count() == df.count()
    with pytest.raises(ValueError):
        layer_materialize(df, "otra", "x")


def test_etl_writes_final_tables_and_views(spark, odd_folder):
    raw = RawTables.read(spark, odd_folder)
    report = {r.tabla: r.filas for r in etl.run_etl(spark, raw).collect()}
    assert report["final.histo_macroactivos"] == clean_local(raw.local).count()
    assert report["final.histo_internacional"] == clean_intl(raw.intl).count()
    assert report["final.catalogo_activos"] == raw.assets.count()
    views = {r.vista: (r.columnas, r.filas) for r in etl.register_views(spark).collect()}
    assert [v for v in etl.VIEW_NAMES] == list(views)
    assert [c for c, _ in views.values()] == [13, 11, 11, 11, 4, 5, 6, 11]
    con = duck_connection(odd_folder)
    assert views["vw_metricas_cliente"][1] == con.execute(pf.CLIENT_METRICS_SQL.replace(
        "\nSELECT * FROM metrics", "\nSELECT count(*) FROM metrics")).fetchall()[0][0]
    assert views["vw_portafolio_total"][1] == views["vw_portafolio_local"][1] + views["vw_portafolio_internacional"][1]
    assert spark.sql("SELECT count(*) FROM vw_portafolio_actual").first()[0] == views["vw_portafolio_actual"][1]
    # A second run replaces the tables: same rows, nothing doubled.
    again = {r.tabla: r.filas for r in etl.run_etl(spark, raw).collect()}
    assert again == report


def test_history_store_is_partitioned_and_prunes(spark, small_folder):
    stored = ft.portfolio_history_store(spark, small_folder)
    assert stored.columns[-1] == "fecha"
    assert _rows(stored) == _rows(pf.with_snapshot_date(ft.portfolio_total(spark, small_folder)))
    parts = spark.sql("SHOW PARTITIONS final.portafolio_historico").count()
    assert parts == stored.select("fecha").distinct().count()
    from patrimonia.operators.reports import positions_in_range

    ranged = positions_in_range(spark.table("final.portafolio_historico"), "2024-12-01", "2024-12-31")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "fecha" in plan.split("PartitionFilters")[1][:300]
    assert ranged.count() == stored.where(F.col("fecha").between("2024-12-01", "2024-12-31")).count()


def test_etl_from_csv_matches_cleaning_of_loaded_rows(spark, odd_folder):
    lines = ft._lines(spark, odd_folder)
    report = {r.tabla: r.filas for r in etl.run_etl_from_csv(lines).collect()}
    raw = etl.raw_tables_from_layer(spark)
    assert report["final.histo_macroactivos"] == clean_local(raw.local).count()
    assert report["final.histo_internacional"] == clean_intl(raw.intl).count()
    codes = [r.cod_activo for r in spark.table("final.catalogo_activos").collect()]
    assert len(codes) == len(set(codes))
