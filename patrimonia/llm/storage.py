"""Rows kept in the folder that the cluster shares for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patrimonia.sources.warehouse import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it again.

    This cuts the lineage, so a lost executor costs no recomputation. Unlike a
    checkpointed frame, the rows carry no inferred constraints along, which
    double with every round of an iteration and in the end stall the planner.
    """
    return materialize(df, "rows")
