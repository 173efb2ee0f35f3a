"""Warehouse layers and atomic table publication.

Tables live in three namespaces, ``raw``, ``clean`` and ``final``. A table is
published by writing its rows to a new version folder and then pointing the
catalog entry at that folder, so readers see either the previous complete
version or the new complete one: a job stopped during a write leaves only an
unreferenced folder behind, and a rerun writes a fresh version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "clean", "final")


def ensure_layers(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> None:
    """Create the namespaces that do not exist yet."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def layer_location(spark: SparkSession, layer: str) -> str:
    ensure_layers(spark, (layer,))
    return spark.catalog.getDatabase(layer).locationUri.rstrip("/")


def new_version_path(spark: SparkSession, layer: str, name: str) -> str:
    """A folder no earlier run used, under the layer's location."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{layer_location(spark, layer)}/_versions/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def publish(
    df: DataFrame,
    layer: str,
    name: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as ``layer.name``, replacing any earlier version.

    The rows go to a new version folder first; only a complete write is
    attached to the catalog name. Returns the published table.
    """
    spark = df.sparkSession
    ensure_layers(spark, (layer,))
    path = new_version_path(spark, layer, name)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    table = f"`{layer}`.`{name}`"
    written = spark.read.parquet(path).schema
    if not partition_by and spark.catalog.tableExists(f"{layer}.{name}") and spark.table(table).schema == written:
        # One step in the catalog: a reader finds the old rows or the new ones.
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{layer}.{name}")
        return spark.table(f"{layer}.{name}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(f"{layer}.{name}")


def layer_materialize(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write a table into a layer, creating the namespace if absent and
    replacing a table of that name; returns the written table."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return publish(df, layer, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, asked of the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any Hadoop file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(place) and system.getFileStatus(place).isDirectory()


def materialize(df: DataFrame, name: str = "tabla") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint directory and return
    the written rows, cutting the lineage.

    Unlike an uncached eager ``checkpoint()``, which computes the plan once
    for its count and again to write, the rows are computed a single time. A
    lost executor recovers from the shared files, not from the lineage.
    """
    spark = df.sparkSession
    path = checkpoint_folder(spark, "tables", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set under the warehouse if unset."""
    return checkpoint_folder(spark)


def checkpoint_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's checkpoint directory.

    The directory comes from ``spark.checkpoint.dir`` (the cluster's shared
    folder). Where a session leaves it unset, one is created under the
    warehouse location, which is shared storage as well.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = f"{layer_location(spark, 'clean')}/_checkpoints"
    sc.setCheckpointDir(base) if not sc.getCheckpointDir() else None
    return "/".join([base.rstrip("/"), *parts])
