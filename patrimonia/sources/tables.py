"""Reading the feed, catalog and segment tables stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from patrimonia.schemas import ASSET_CATALOG, BANK_CATALOG, INTL_RAW, LOCAL_RAW, RISK_CATALOG, SEGMENTS

DELIVERY_LINES = T.StructType(
    [
        T.StructField("archivo", T.StringType(), True),
        T.StructField("num_linea", T.LongType(), True),
        T.StructField("linea", T.BinaryType(), True),
    ]
)

DECLARED = {
    "historico_macroactivos": LOCAL_RAW,
    "historico_internacional": INTL_RAW,
    "cat_perfil_riesgo": RISK_CATALOG,
    "catalogo_activos": ASSET_CATALOG,
    "catalogo_banca": BANK_CATALOG,
    "cliente_segmento": SEGMENTS,
    "entregas_csv": DELIVERY_LINES,
}

INPUT_TABLES = [
    "cat_perfil_riesgo",
    "catalogo_activos",
    "catalogo_banca",
    "historico_macroactivos",
    "historico_internacional",
    "cliente_segmento",
    "entregas_csv",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table ``{folder}/{name}.parquet`` under its declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class RawTables:
    """The two position feeds and three catalogs, all text."""

    local: DataFrame
    intl: DataFrame
    risks: DataFrame
    assets: DataFrame
    banks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(
            local=read_table(spark, folder, "historico_macroactivos"),
            intl=read_table(spark, folder, "historico_internacional"),
            risks=read_table(spark, folder, "cat_perfil_riesgo"),
            assets=read_table(spark, folder, "catalogo_activos"),
            banks=read_table(spark, folder, "catalogo_banca"),
        )
