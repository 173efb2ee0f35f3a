"""Size-checked broadcasts and ordinals within large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from patrimonia.sources.warehouse import materialize

# Largest dimension, in rows, that is shipped to every task in a join.
BROADCAST_ROW_LIMIT = 1_000_000
# Position rows that one task holds in memory at once: about 150 MB.
ROWS_PER_TASK = 250_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only after counting it.

    The count is one cheap job over a dimension table; above the limit the
    DataFrame is returned as it is and the planner picks a shuffle join.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def spread(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows with equal ``keys`` together, in parts of about ``rows_per_task``.

    A small table is left to adaptive execution, which joins small parts.
    """
    parts = -(-df.count() // rows_per_task)
    few = parts <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(*keys) if few else df.repartition(parts, *keys)


def ordinal_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    alias: str = "orden",
    partitions: int | None = None,
) -> DataFrame:
    """Row number 1, 2, ... within each group under ``order_cols``.

    A window partitioned by the group would sort a whole group in one task,
    and a group here (all values of one column) can be as large as the table.
    Instead the rows are range-partitioned on (group, order), numbered inside
    each range partition, and shifted by the counts of the same group in the
    earlier partitions. Range partitions are contiguous and ordered, so the
    sum is the exact global row number. The offset table holds at most one
    row per (partition, group) pair. Group columns must not be NULL.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(c) for c in group_cols] + list(order_cols)
    ranged = df.repartitionByRange(n, *sort_keys).withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged, "ranged")  # both readers below see the same partitions
    local = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid", *group_cols).orderBy(*order_cols))
    )
    counts = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))).drop("_cnt")
    # The offsets are tiny; adaptive execution turns this into a broadcast
    # join from their measured size.
    joined = local.join(offsets, ["_pid", *group_cols], "inner")
    return joined.withColumn(alias, (F.col("_off") + F.col("_rn")).cast("int")).drop("_pid", "_rn", "_off")
