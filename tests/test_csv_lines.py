"""Delivered CSV lines parsed by Spark against Python's csv module."""

import csv

import pytest
from pyspark.sql import functions as F
from patrimonia.plans import from_tables as ft
from patrimonia.schemas import DELIVERED_FILES, LATIN1_FILES
from tests.helpers import canonical


def _files(spark, folder):
    rows = ft._lines(spark, folder).collect()
    files = {}
    for r in rows:
        name = r.archivo.rsplit("/", 1)[-1]
        text = bytes(r.linea).decode("latin-1" if name in LATIN1_FILES else "utf-8")
        files.setdefault(r.archivo, {})[r.num_linea] = text
    return files


def _fields(text):
    return next(csv.reader([text], quotechar='"', doublequote=True))


def test_header_fields_are_normalised(spark, odd_folder):
    rows = ft.header_normalize(spark, odd_folder).collect()
    files = _files(spark, odd_folder)
    want = []
    for archivo, lines in files.items():
        name = archivo.rsplit("/", 1)[-1]
        declared = DELIVERED_FILES.get(name, (None, []))[1]
        for i, f in enumerate(_fields(lines[1])):
            nombre = f.strip().lower()
            want.append((archivo, i + 1, nombre, nombre in declared))
    assert canonical([(r.archivo, r.posicion, r.nombre, r.declarada) for r in rows]) == canonical(want)


def test_delivery_report_and_rejection(spark, odd_folder):
    report = {(r.entrega, r.archivo): r for r in ft.load_csv_deliveries(spark, odd_folder).collect()}
    violations = ft.catalog_constraints(spark, odd_folder).collect()
    rejected = {v.fuente.rsplit("/", 1)[0] for v in violations if "/" in v.fuente}
    files = _files(spark, odd_folder)
    for (entrega, archivo), r in report.items():
        present = f"{entrega}/{archivo}" in files
        if not present:
            assert (r.estado, r.filas_cargadas, r.lineas_rechazadas) == ("ausente", 0, 0)
        elif entrega in rejected:
            assert r.estado == "rechazada" and r.filas_cargadas == 0
        else:
            assert r.estado == "cargada"
    loaded = spark.table("raw.historico_macroactivos_entregas").where("entrega NOT IN ('')").count()
    want = sum(r.filas_cargadas for (e, a), r in report.items() if a == "historico_aba_macroactivos.csv")
    assert loaded == want
    # Loading the same deliveries again replaces their rows instead of adding them.
    ft.load_csv_deliveries(spark, odd_folder).collect()
    assert spark.table("raw.historico_macroactivos_entregas").count() == want


def test_files_on_storage_read_into_the_same_lines(spark, odd_folder, tmp_path):
    from patrimonia.sources.csv_files import delivery_lines

    stored = {(r.archivo, r.num_linea): bytes(r.linea) for r in ft._lines(spark, odd_folder).collect()}
    by_file = {}
    for (archivo, n), line in stored.items():
        by_file.setdefault(archivo, {})[n] = line
    for archivo, lines in by_file.items():
        target = tmp_path / archivo
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(b"\n".join(lines[n] for n in sorted(lines)) + b"\n")
    got = {(r.archivo, r.num_linea): bytes(r.linea) for r in delivery_lines(spark, str(tmp_path)).collect()}
    assert got == stored


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    from patrimonia.sources.csv_files import delivery_lines

    lines = [b"a,b"] + [b"%d,\xf1\xff" % i + b"x" * (i % 50) for i in range(5000)] + [b"", b"last"]
    (tmp_path / "enero 1+2 ñ%").mkdir()
    (tmp_path / "enero 1+2 ñ%" / "f.csv").write_bytes(b"\r\n".join(lines) + b"\r\n")
    (tmp_path / "enero 1+2 ñ%" / "g.csv").write_bytes(b"\n\nx")
    (tmp_path / "enero 1+2 ñ%" / "empty.csv").write_bytes(b"")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = delivery_lines(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    want = [("enero 1+2 ñ%/f.csv", i, x) for i, x in enumerate(lines, 1)]
    want += [("enero 1+2 ñ%/g.csv", i, x) for i, x in enumerate([b"", b"", b"x"], 1)]
    assert sorted((r.archivo, r.num_linea, bytes(r.linea)) for r in got) == want
    assert len({r.task for r in got if r.archivo == "enero 1+2 ñ%/f.csv"}) > 1


def _delivery(name, value):
    """One made-up local file of a single row."""
    file = f"{name}/historico_aba_macroactivos.csv"
    return [(file, 1, b"id_sistema_cliente,aba"), (file, 2, f"{value},1.0".encode())]
