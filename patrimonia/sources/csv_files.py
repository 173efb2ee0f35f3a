"""Delivered CSV files on storage, read into one row per physical line.

The parsers in ``csv_lines`` work on a lines table (archivo, num_linea,
linea). This source builds that table from files under a root folder laid
out as ``<root>/<delivery>/<file>.csv``. Spark's text source splits large files
over many tasks and hands on the bytes of each line as they are, whatever the
file's own encoding. Lines are counted per split, and the counts of the splits
before it give each line its exact number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrimonia.sources.warehouse import materialize

c = F.col


def delivery_lines(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """(archivo, num_linea, linea) for every line of every delivered file.

    ``archivo`` is ``<delivery>/<file>`` relative to ``root``. A line break
    at the very end of a file does not start another line. Lines end in LF or
    CR LF; a UTF-8 byte order mark at the start of a file is left out.
    """
    text = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(root)
    )
    # Written once: a second read could split the files at other places.
    lines = materialize(
        text.select(
            c("_metadata.file_path").alias("ruta"),
            c("_metadata.file_block_start").alias("inicio"),
            F.monotonically_increasing_id().alias("lugar"),
            c("value").cast("binary").alias("linea"),
        ),
        "lineas",
    )
    splits = lines.groupBy("ruta", "inicio").agg(F.min("lugar").alias("primera"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("ruta").orderBy("inicio").rowsBetween(Window.unboundedPreceding, -1)
    # The path is percent-encoded, but a plus sign in it is no space.
    archivo = F.url_decode(F.replace(F.regexp_extract(c("ruta"), r"([^/]+/[^/]+)$", 1), F.lit("+"), F.lit("%2B")))
    previas = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    splits = materialize(splits.select("*", archivo.alias("archivo"), previas.alias("previas")), "partes")
    return lines.join(splits, ["ruta", "inicio"]).select(
        "archivo",
        (c("previas") + c("lugar") - c("primera") + 1).cast("bigint").alias("num_linea"),
        F.expr("IF(endswith(linea, X'0D'), substring(linea, 1, length(linea) - 1), linea)").alias("linea"),
    )
