"""Streaming jobs over the local and foreign position feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patrimonia.functions.dates import snapshot_date
from patrimonia.functions.numbers import NUMBER_PATTERN, parse_decimal
from patrimonia.operators.cleaning import drop_bad_coupon, fill_symbol, type_intl
from patrimonia.operators.portfolio import SNAPSHOT_DATE_SQL_EXPR
from patrimonia.operators.repair import REPAIRED_LOCAL_ROWS_SQL, repair_local_rows
from patrimonia.schemas import AMOUNT, INTL_COLUMNS, SUM_AMOUNT
from patrimonia.sources.warehouse import path_exists
from patrimonia.streaming.feeds import append_to_files

c = F.col


def repaired_stream(local_stream: DataFrame) -> DataFrame:
    """Row repair is per row, so it applies to a stream unchanged."""
    return repair_local_rows(local_stream)


def cleaned_intl_stream(intl_stream: DataFrame) -> DataFrame:
    """Coupon filter, cross-batch deduplication, labels and types.

    ``dropDuplicates`` over all twelve columns keeps every row seen so far in
    the state store, so a repeat is dropped however late it arrives; the
    state grows with the number of distinct rows.
    """
    return type_intl(fill_symbol(drop_bad_coupon(intl_stream).dropDuplicates(INTL_COLUMNS)))


def start_local_repair(local_stream: DataFrame, location: str) -> StreamingQuery:
    return append_to_files(repaired_stream(local_stream), location, "local_repair")


def start_clean_intl(intl_stream: DataFrame, location: str) -> StreamingQuery:
    return append_to_files(cleaned_intl_stream(intl_stream), location, "clean_intl")


def snapshot_client_totals(local_stream: DataFrame) -> DataFrame:
    """Running rows and value per (snapshot date, client) of the repaired
    stream. Keyed by client as well as date, so the state of one date is
    spread over many keys and distinct clients fall out of the key count."""
    rows = repaired_stream(local_stream).select(
        snapshot_date(c("ingestion_year"), c("ingestion_month"), c("new_ingestion_day")).alias("fecha"),
        c("new_id_sistema").alias("cliente"),
        parse_decimal(c("new_aba"), AMOUNT).alias("valor"),
    )
    return rows.groupBy("fecha", "cliente").agg(F.count(F.lit(1)).alias("filas"), F.sum("valor").alias("valor"))


def start_snapshot_totals(local_stream: DataFrame, location: str) -> StreamingQuery:
    """Each micro-batch writes the keys it updated to its own folder
    (``batch=N``); a replayed batch overwrites its folder, so the change log
    is exactly-once. Late rows update their own snapshot's keys."""
    changes = f"{location}/changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    return (
        snapshot_client_totals(local_stream)
        .writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{location}/checkpoint")
        .queryName("snapshot_totals")
        .trigger(availableNow=True)
        .start()
    )


def snapshot_totals_from_changes(spark: SparkSession, location: str) -> DataFrame:
    """Per snapshot date: rows, distinct clients and value, from the latest
    change of every (date, client) key."""
    if not path_exists(spark, f"{location}/changes"):
        return spark.createDataFrame([], "fecha date, filas bigint, clientes bigint, valor decimal(38,4)")
    changes = spark.read.parquet(f"{location}/changes")
    latest = changes.groupBy("fecha", "cliente").agg(
        F.max(F.struct(c("batch"), c("filas"), c("valor"))).alias("_l")
    )
    return latest.groupBy("fecha").agg(
        F.sum("_l.filas").cast("bigint").alias("filas"),
        F.count("cliente").cast("bigint").alias("clientes"),
        F.sum("_l.valor").cast(SUM_AMOUNT).alias("valor"),
    )


def _snapshot_totals_sql() -> str:
    date = SNAPSHOT_DATE_SQL_EXPR.replace("ingestion_day", "new_ingestion_day")
    value = f"CASE WHEN regexp_matches(trim(new_aba), '{NUMBER_PATTERN}') THEN TRY_CAST(trim(new_aba) AS DECIMAL(24,4)) END"
    return f"""SELECT fecha, CAST(count(*) AS BIGINT) AS filas, CAST(count(DISTINCT new_id_sistema) AS BIGINT) AS clientes,
    CAST(sum(valor) AS DECIMAL(38,4)) AS valor
FROM (SELECT *, {date} AS fecha, {value} AS valor FROM ({REPAIRED_LOCAL_ROWS_SQL}) AS r) AS d GROUP BY fecha"""


# DuckDB statement of the final per-snapshot totals.
SNAPSHOT_TOTALS_SQL = _snapshot_totals_sql()
