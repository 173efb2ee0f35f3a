"""Declared schemas of the feeds, catalogs and typed tables.

Every delivered column is text: the feeds come from CSV files, where a missing
cell is written as the sentinel ``'NaN'``. Nothing is inferred on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

MISSING = "NaN"

LOCAL_COLUMNS = [
    "ingestion_year",
    "ingestion_month",
    "ingestion_day",
    "id_sistema_cliente",
    "macroactivo",
    "cod_activo",
    "aba",
    "cod_perfil_riesgo",
    "cod_banca",
    "year",
    "month",
]

INTL_COLUMNS = [
    "ingestion_year",
    "ingestion_month",
    "ingestion_day",
    "id_sistema_cliente",
    "simbol",
    "cusip",
    "isin",
    "nombre_activo",
    "cantidad",
    "valor_mercado",
    "fecha_vencimiento",
    "tasa_cupon",
]

# Repaired copies of the local cells, in the order the repair pass adds them.
REPAIRED_COLUMNS = [
    "new_ingestion_day",
    "new_id_sistema",
    "new_macroactivo",
    "new_cod_activo",
    "new_aba",
    "new_cod_perfil",
    "new_cod_banca",
    "new_year",
    "new_month",
]

RISK_CATALOG_COLUMNS = ["cod_perfil_riesgo", "perfil_riesgo"]
ASSET_CATALOG_COLUMNS = ["activo", "cod_activo"]
BANK_CATALOG_COLUMNS = ["banca", "cod_banca"]

SEGMENT_COLUMNS = [
    "id_sistema_cliente",
    "segmento",
    "aum_total",
    "num_activos",
    "pct_mayor_posicion",
    "pct_exposicion_usd",
]


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema for a delivered file or raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


LOCAL_RAW = text_schema(LOCAL_COLUMNS)
INTL_RAW = text_schema(INTL_COLUMNS)
RISK_CATALOG = text_schema(RISK_CATALOG_COLUMNS)
ASSET_CATALOG = text_schema(ASSET_CATALOG_COLUMNS)
BANK_CATALOG = text_schema(BANK_CATALOG_COLUMNS)

CLIENT_ID = T.DecimalType(38, 0)
AMOUNT = T.DecimalType(24, 4)
QUANTITY = T.DecimalType(24, 8)
COUPON = T.DecimalType(24, 8)
SUM_AMOUNT = T.DecimalType(38, 4)

SEGMENTS = T.StructType(
    [
        T.StructField("id_sistema_cliente", T.LongType(), False),
        T.StructField("segmento", T.IntegerType(), True),
        T.StructField("aum_total", T.DoubleType(), True),
        T.StructField("num_activos", T.IntegerType(), True),
        T.StructField("pct_mayor_posicion", T.DoubleType(), True),
        T.StructField("pct_exposicion_usd", T.DoubleType(), True),
    ]
)

# Delivered file name -> (raw table name, declared columns).
DELIVERED_FILES = {
    "cat_perfil_riesgo.csv": ("cat_perfil_riesgo", RISK_CATALOG_COLUMNS),
    "catalogo_activos.csv": ("catalogo_activos", ASSET_CATALOG_COLUMNS),
    "catalogo_banca.csv": ("catalogo_banca", BANK_CATALOG_COLUMNS),
    "historico_aba_macroactivos.csv": ("historico_macroactivos", LOCAL_COLUMNS),
    "historico_aba_usd_internacional.csv": ("historico_internacional", INTL_COLUMNS),
}

# Catalog file name -> (code column, label column).
CATALOG_KEYS = {
    "cat_perfil_riesgo.csv": ("cod_perfil_riesgo", "perfil_riesgo"),
    "catalogo_activos.csv": ("cod_activo", "activo"),
    "catalogo_banca.csv": ("cod_banca", "banca"),
}

# Files decoded as Latin-1; every other delivered file is UTF-8.
LATIN1_FILES = {"catalogo_activos.csv"}
