"""Plans and streams under the conditions of a large table."""

from pyspark.sql import functions as F

from patrimonia.operators import cleaning as cl
from patrimonia.operators import repair as rp
from patrimonia.plans import from_tables as ft
from tests.helpers import canonical


def test_largest_client_is_split_in_the_imputation_join(spark, small_folder):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    repaired = cl.dedup_local(rp.repair_local_rows(ft._local(spark, small_folder)))
    want = canonical(cl.fill_risk_code(repaired).collect())
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        filled = cl.fill_risk_code(repaired)
        assert canonical(filled.collect()) == want
        assert "skew=true" in filled._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_commonest_values_are_counted_before_they_are_sorted(spark):
    rows = [("1", "b"), ("1", "a"), ("1", "a"), ("1", "b"), ("1", None), ("1", None), ("1", None), ("2", None), (None, "c")]
    keyed = spark.createDataFrame(rows, "id string, v string").select(F.struct("id").alias(cl.CLIENT_KEY), "v")
    found = cl.commonest(keyed, F.col("v"), "m")
    assert {(r[0].id, r.m) for r in found.collect()} == {("1", "a"), ("2", None), (None, "c")}
    wanted = ["_risk_mode", "_bank_mode", "_code_mode"]
    cells = keyed.select(cl.CLIENT_KEY, *[F.col("v").alias(x) for x in (cl.RISK, cl.BANK, cl.CODE, cl.CLASS)])
    modes = {r[0].id: tuple(r[1:]) for r in cl.client_modes(cells, wanted).collect()}
    assert modes["1"] == ("a", "a", "a") and modes["2"] == (None, None, None)
    # An aggregate of objects keeps one for each row once a task has many clients.
    assert "ObjectHashAggregate" not in cl.client_modes(cells, wanted)._jdf.queryExecution().executedPlan().toString()


def test_complete_rows_are_not_sent_to_the_imputation_join(spark, small_folder):
    repaired = cl.dedup_local(rp.repair_local_rows(ft._local(spark, small_folder)))
    parts = cl.impute(repaired)._jdf.queryExecution().optimizedPlan().children()
    assert parts.size() == 2
    assert ["Join" in parts.apply(i).toString() for i in range(2)] == [False, True]


def test_stream_reads_a_table_of_part_files(spark, small_folder, tmp_path):
    for name in ("historico_macroactivos", "historico_internacional"):
        spark.read.parquet(f"{small_folder}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got = ft.stream_local_repair(spark, str(tmp_path))
    assert got.count() == ft.repair_local_rows(spark, str(tmp_path)).count() > 0
    assert ft.stream_clean_intl(spark, str(tmp_path)).count() == ft.clean_intl_positions(spark, str(tmp_path)).count() > 0
