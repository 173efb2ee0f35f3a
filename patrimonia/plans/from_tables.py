"""Every job and report run over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``{folder}/{name}.parquet``) and returns the result as a DataFrame. Jobs that
publish tables write them to the session's warehouse and return what they
wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from patrimonia.operators import approx as apx
from patrimonia.operators import cleaning as cl
from patrimonia.operators import constraints as cons
from patrimonia.operators import portfolio as pf
from patrimonia.operators import profiling as prof
from patrimonia.operators import repair as rp
from patrimonia.operators import reports as rpt
from patrimonia.operators import segmentation as sg
from patrimonia.plans import delivery_profiles as dp
from patrimonia.plans import etl
from patrimonia.plans import segmentation as seg
from patrimonia.plans import stored
from patrimonia.plans.cleaning import clean_intl, clean_local
from patrimonia.plans.cleaning import cleaning_report as _cleaning_report
from patrimonia.plans.latest import feed_dates, latest_positions
from patrimonia.schemas import INTL_RAW, LOCAL_RAW
from patrimonia.sources import csv_lines as cv
from patrimonia.sources import deliveries as dl
from patrimonia.sources import warehouse as wh
from patrimonia.sources.stored import Warehouse
from patrimonia.sources.tables import INPUT_TABLES, RawTables, read_table
from patrimonia.sources.warehouse import publish
from patrimonia.streaming import client_metrics as cm
from patrimonia.streaming import feeds as sf
from patrimonia.streaming import jobs as sj


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.read(spark, folder)


def _local(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "historico_macroactivos")


def _intl(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "historico_internacional")


# Row repair of the local feed.
def drop_missing_client(spark: SparkSession, folder: str) -> DataFrame:
    return rp.drop_missing_client(_local(spark, folder))


def repair_day(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repair_day(_local(spark, folder))


def repair_client_id(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repair_client_id(_local(spark, folder))


def repair_asset_class(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repair_asset_class(_local(spark, folder))


def repair_asset_code(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repair_asset_code(_local(spark, folder))


def repair_amount(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repair_amount(_local(spark, folder))


def repair_risk_code(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repair_risk_code(_local(spark, folder))


def repair_bank_code(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repair_bank_code(_local(spark, folder))


def repair_period(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repair_period(_local(spark, folder))


def repair_local_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repair_local_rows(_local(spark, folder))


# Deduplication, imputation and typing.
def _deduped_local(spark: SparkSession, folder: str) -> DataFrame:
    return cl.dedup_local(rp.repair_local_rows(_local(spark, folder)))


def dedup_local(spark: SparkSession, folder: str) -> DataFrame:
    return _deduped_local(spark, folder)


def fill_asset_class(spark: SparkSession, folder: str) -> DataFrame:
    return cl.impute(_deduped_local(spark, folder), True, False, False, False, False)


def fill_risk_code(spark: SparkSession, folder: str) -> DataFrame:
    return cl.impute(_deduped_local(spark, folder), True, True, False, False, False)


def default_risk_code(spark: SparkSession, folder: str) -> DataFrame:
    return cl.impute(_deduped_local(spark, folder), True, True, True, False, False)


def fill_bank_code(spark: SparkSession, folder: str) -> DataFrame:
    return cl.impute(_deduped_local(spark, folder), True, True, True, True, False)


def fill_asset_code(spark: SparkSession, folder: str) -> DataFrame:
    return cl.impute(_deduped_local(spark, folder), True, True, True, True, True)


def type_local(spark: SparkSession, folder: str) -> DataFrame:
    return clean_local(_local(spark, folder))


def drop_bad_coupon(spark: SparkSession, folder: str) -> DataFrame:
    return cl.drop_bad_coupon(_intl(spark, folder))


def dedup_intl(spark: SparkSession, folder: str) -> DataFrame:
    return cl.dedup_intl(cl.drop_bad_coupon(_intl(spark, folder)))


def fill_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return cl.fill_symbol(cl.dedup_intl(cl.drop_bad_coupon(_intl(spark, folder))))


def type_intl(spark: SparkSession, folder: str) -> DataFrame:
    return clean_intl(_intl(spark, folder))


def clean_local_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the local feed and publish it as final.histo_macroactivos."""
    return publish(clean_local(_local(spark, folder)), "final", "histo_macroactivos")


def clean_intl_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the foreign feed and publish it as final.histo_internacional."""
    return publish(clean_intl(_intl(spark, folder)), "final", "histo_internacional")


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaning_report(_local(spark, folder), _intl(spark, folder))


def snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    return pf.snapshot_date_table(_local(spark, folder), _intl(spark, folder))


# Portfolio views.
def _views(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    raw = _raw(spark, folder)
    local_view = pf.portfolio_local(clean_local(raw.local), raw.assets, raw.risks, raw.banks)
    intl_view = pf.portfolio_intl(clean_intl(raw.intl))
    return local_view, intl_view


def _total(spark: SparkSession, folder: str) -> DataFrame:
    return pf.portfolio_total(*_views(spark, folder))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-date rows of the combined portfolio, written once."""
    raw = _raw(spark, folder)
    return latest_positions(_total(spark, folder), feed_dates(raw.local, raw.intl))


def portfolio_local(spark: SparkSession, folder: str) -> DataFrame:
    return _views(spark, folder)[0]


def portfolio_intl(spark: SparkSession, folder: str) -> DataFrame:
    return _views(spark, folder)[1]


def portfolio_total(spark: SparkSession, folder: str) -> DataFrame:
    return _total(spark, folder)


def portfolio_current(spark: SparkSession, folder: str) -> DataFrame:
    return _current(spark, folder)


def client_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pf.client_summary(_current(spark, folder))


def asset_composition(spark: SparkSession, folder: str) -> DataFrame:
    return pf.asset_composition(_current(spark, folder))


def composition_pct(spark: SparkSession, folder: str) -> DataFrame:
    return pf.composition_pct(pf.asset_composition(_current(spark, folder)))


def client_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return pf.client_metrics(_current(spark, folder))


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return pf.catalog_coverage(clean_local(raw.local), raw.assets, raw.risks, raw.banks)


# Client reports over the whole date range.
def _range_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.positions_in_range(_total(spark, folder))


def client_list(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.client_list(_total(spark, folder))


def snapshot_dates(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.snapshot_dates(_total(spark, folder))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.date_bounds(_total(spark, folder))


def positions_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return _range_rows(spark, folder)


def range_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.range_kpis(_range_rows(spark, folder))


def range_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.range_metrics(_range_rows(spark, folder))


def client_range_report(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.client_range_report(_range_rows(spark, folder))


def range_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.range_class_mix(_range_rows(spark, folder))


def range_intl_assets(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.range_intl_assets(_range_rows(spark, folder))


def aum_history(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.aum_history(_total(spark, folder))


def client_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every client's report over all dates."""
    return rpt.client_report(wh.materialize(_total(spark, folder), "portafolio_total"))


def position_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.position_changes(wh.materialize(_total(spark, folder), "portafolio_total"))


def asset_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.asset_recommendations(_current(spark, folder), _stored_segments(spark, folder))


def _top_local(spark: SparkSession, folder: str) -> DataFrame:
    local_view = _views(spark, folder)[0]
    return rpt.top_local_assets(rpt.positions_in_range(local_view.select(*pf.PORTFOLIO_COLUMNS)))


def top_local_assets(spark: SparkSession, folder: str) -> DataFrame:
    return _top_local(spark, folder)


def report_labels(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.report_labels(rpt.client_range_report(_range_rows(spark, folder)))


def top_assets_labels(spark: SparkSession, folder: str) -> DataFrame:
    return rpt.top_assets_labels(_top_local(spark, folder))


# Data profiles.
def _inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in INPUT_TABLES}


def _feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"historico_macroactivos": _local(spark, folder), "historico_internacional": _intl(spark, folder)}


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prof.table_counts(_inputs(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.column_profile(_inputs(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prof.null_counts(_feeds(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prof.value_counts(_feeds(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prof.preview_rows(_local(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prof.sample_rows(_local(spark, folder))


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return prof.raw_quality_report(_feeds(spark, folder))


# Approximate summaries.
def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    return apx.approx_distinct_clients(_total(spark, folder))


def approx_aum_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return apx.approx_aum_quantiles(client_metrics(spark, folder))


def approx_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return apx.approx_value_counts(_feeds(spark, folder))


# Delivered CSV files and the warehouse jobs.
def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entregas_csv")


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return cv.csv_ingest(_lines(spark, folder))


def header_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return cv.header_fields(_lines(spark, folder))


def csv_tolerant_read(spark: SparkSession, folder: str) -> DataFrame:
    return cv.csv_tolerant_read(_lines(spark, folder))


def csv_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cv.bad_lines(_lines(spark, folder))


def catalog_read(spark: SparkSession, folder: str) -> DataFrame:
    return cv.catalog_read(_lines(spark, folder))


def catalog_constraints(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    tables = {"cat_perfil_riesgo": raw.risks, "catalogo_activos": raw.assets, "catalogo_banca": raw.banks}
    return cons.catalog_constraints(tables, cv.catalog_read(_lines(spark, folder)))


def layer_materialize(spark: SparkSession, folder: str) -> DataFrame:
    return wh.layer_materialize(_local(spark, folder), "raw", "historico_macroactivos")


def load_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return dl.load_csv_deliveries(_lines(spark, folder))


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    return etl.run_etl(spark, _raw(spark, folder))


def run_etl_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    return etl.run_etl_from_csv(_lines(spark, folder))


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Write the final tables from the folder's feeds, then publish the views."""
    etl.run_etl(spark, _raw(spark, folder)).collect()
    return etl.register_views(spark)


def portfolio_history_store(spark: SparkSession, folder: str) -> DataFrame:
    return etl.portfolio_history_store(_total(spark, folder))


def warehouse_reopen(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a new warehouse from the folder's feeds, then open it again by its
    location alone and list what is there."""
    location = wh.checkpoint_folder(spark, "almacenes", uuid.uuid4().hex)
    stored.fill_from_tables(Warehouse(spark, location), _raw(spark, folder))
    return stored.contents(Warehouse(spark, location))


def daily_delivery_run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's deliveries into a new warehouse, one after another."""
    location = wh.checkpoint_folder(spark, "almacenes", uuid.uuid4().hex)
    return stored.take_deliveries(Warehouse(spark, location), _lines(spark, folder))


def delivery_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the folder's deliveries into a new warehouse."""
    warehouse = Warehouse(spark, wh.checkpoint_folder(spark, "almacenes", uuid.uuid4().hex))
    dp.store_profiles(warehouse, _lines(spark, folder))
    return dp.delivery_profiles(warehouse)


# Segmentation.
def _features(spark: SparkSession, folder: str) -> DataFrame:
    return sg.segment_features(client_metrics(spark, folder))


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return sg.standardize(_features(spark, folder), keep=["aum_total"])


def _stored_segments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cliente_segmento")


def segment_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    return sg.standardize(_features(spark, folder))


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return sg.kmeans_segments(_points(spark, folder))


def cluster_inertia(spark: SparkSession, folder: str) -> DataFrame:
    return sg.cluster_inertia(standardize(spark, folder), _stored_segments(spark, folder))


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    return sg.cluster_silhouette(standardize(spark, folder), _stored_segments(spark, folder))


def cluster_silhouette_sampled(spark: SparkSession, folder: str) -> DataFrame:
    return sg.cluster_silhouette_sampled(standardize(spark, folder), _stored_segments(spark, folder))


def k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return sg.k_sweep(_points(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sg.segment_profile(_features(spark, folder), _stored_segments(spark, folder))


def run_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    return seg.run_segmentation(client_metrics(spark, folder), _stored_segments(spark, folder))


def segmentation_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Segment every month of the folder's history into a new warehouse."""
    location = wh.checkpoint_folder(spark, "almacenes", uuid.uuid4().hex)
    # By month, so that each run reads its own rows only.
    path = wh.checkpoint_folder(spark, "historia", uuid.uuid4().hex)
    pf.with_snapshot_date(_total(spark, folder)).write.partitionBy("fecha").parquet(path)
    return seg.segmentation_backfill(Warehouse(spark, location), spark.read.parquet(path))


def segment_changes(spark: SparkSession, folder: str) -> DataFrame:
    before = read_table(spark, folder, "cliente_segmento_anterior")
    return seg.segment_changes(before, _stored_segments(spark, folder))


# Streaming jobs over the folder's feeds, run until caught up.
def _local_stream(spark: SparkSession, folder: str) -> DataFrame:
    return sf.read_table_stream(spark, folder, "historico_macroactivos", LOCAL_RAW)


def _intl_stream(spark: SparkSession, folder: str) -> DataFrame:
    return sf.read_table_stream(spark, folder, "historico_internacional", INTL_RAW)


def stream_local_repair(spark: SparkSession, folder: str) -> DataFrame:
    location = sf.stream_location(spark, "local_repair", folder)
    sf.finish(sj.start_local_repair(_local_stream(spark, folder), location))
    return spark.read.parquet(f"{location}/sink")


def stream_clean_intl(spark: SparkSession, folder: str) -> DataFrame:
    location = sf.stream_location(spark, "clean_intl", folder)
    sf.finish(sj.start_clean_intl(_intl_stream(spark, folder), location))
    return spark.read.parquet(f"{location}/sink")


def stream_snapshot_totals(spark: SparkSession, folder: str) -> DataFrame:
    location = sf.stream_location(spark, "snapshot_totals", folder)
    sf.finish(sj.start_snapshot_totals(_local_stream(spark, folder), location))
    return sj.snapshot_totals_from_changes(spark, location)


def stream_client_metrics(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    location = sf.stream_location(spark, "client_metrics", folder)
    local_stream = _local_stream(spark, folder)
    for query in cm.start_client_metrics(local_stream, _intl_stream(spark, folder), raw, location):
        sf.finish(query)
    return cm.current_metrics(cm.state_at(local_stream, location), raw)
