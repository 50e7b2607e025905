"""Streams cut into several batches, stopped and restarted, against batch results."""

import datetime as dt

from pyspark.sql import functions as F

from letargo.jobs import notices, streams
from letargo.operators.accounts import manager_dimension
from letargo.plans.dormant import dormant_accounts
from letargo.policy import RECEIPT_SCHEMA, USER_SCHEMA, Policy
from letargo.session import table
from letargo.streaming import receipts as rs
from letargo.streaming import users as us
from tests.oracle import rows_of_spark


def pieces_of(df, pieces, order):
    """``df`` cut into ``pieces`` consecutive ranges of ``order``."""
    bounds = df.select(F.percentile_approx(order, [i / pieces for i in range(1, pieces)], 10000)).first()[0]
    edges = [None, *bounds, None]
    out = []
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        out.append(part)
    return out


def write_pieces(parts, folder):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)


def split_into_files(df, folder, pieces, order):
    """Write ``df`` as ``pieces`` files in ``order``, one folder write per piece."""
    write_pieces(pieces_of(df, pieces, order), folder)


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_a_stream_with_a_new_checkpoint_keeps_earlier_appends(spark, tiny, scratch):
    run = notices.standard_run(spark, tiny, scratch)
    stored = run.write().where("audiencia = 'usuario'").orderBy("orden").limit(2).collect()
    before = run.inputs.user_ledger.read().count()
    for n, message in enumerate(stored):
        receipt = [(run.run_id, "usuario", message["id_destinatario"], True, None, dt.datetime(2026, 7, 2))]
        spark.createDataFrame(receipt, RECEIPT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in{n}")
        query = rs.start_ledger_stream(
            stream(spark, f"{scratch}/in{n}", RECEIPT_SCHEMA), run.outbox.read(run.run_id), run.inputs.user_ledger,
            run.inputs.manager_ledger, run.run_id, f"{scratch}/journal", f"{scratch}/ck{n}",
        )
        query.awaitTermination()
    appended = {r["correo"] for r in rs.read_journal(spark, f"{scratch}/journal", run.run_id).collect()}
    assert appended == {m["destinatario"] for m in stored} and len(appended) == 2
    assert run.inputs.user_ledger.read().count() == before + 2


def test_user_stream_equals_batch(spark, small, scratch):
    users = table(spark, small, "usuarios")
    source = f"{scratch}/usuarios"
    split_into_files(users, source, 3, "_ord")
    dimension = manager_dimension(table(spark, small, "jefaturas"))
    policy = Policy(dt.date(2026, 7, 1))
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    q = us.start_dormant_stream(stream(spark, source, USER_SCHEMA), dimension, policy, out, ck)
    q.awaitTermination()
    cols = ["_ord", "id_usuario", "dias_inactivo", "estado", "id_jefatura", "nombre_jefatura", "correo_jefatura"]
    expected = dormant_accounts(users, table(spark, small, "jefaturas"), policy).select(*cols)
    assert rows_of_spark(spark.read.parquet(out).select(*cols)) == rows_of_spark(expected)


def test_user_stream_does_not_depend_on_file_order(spark, tiny, scratch):
    users = table(spark, tiny, "usuarios")
    large = F.when(F.col("id_usuario").isNotNull(), F.col("id_usuario") + F.lit(1 << 53))  # odd ids here have no exact float
    users = users.withColumn("id_usuario", large)
    source, out = f"{scratch}/usuarios", f"{scratch}/out"
    write_pieces(pieces_of(users, 4, "_ord")[::-1], source)
    managers, policy = table(spark, tiny, "jefaturas"), Policy(dt.date(2026, 7, 1))
    us.start_dormant_stream(stream(spark, source, USER_SCHEMA), manager_dimension(managers), policy, out, f"{scratch}/ck").awaitTermination()
    got = us.read_candidates(spark, out)
    assert rows_of_spark(got) == rows_of_spark(dormant_accounts(users, managers, policy).select(*got.columns))


def test_hourly_windows_keep_late_rows(spark, tiny, scratch):
    receipts = table(spark, tiny, "entregas").withColumn("__i", F.monotonically_increasing_id())
    source = f"{scratch}/entregas"
    split_into_files(receipts, source, 3, "__i")
    out = f"{scratch}/ventanas"
    q = rs.start_hourly_stream(stream(spark, source, RECEIPT_SCHEMA), out, f"{scratch}/ck")
    q.awaitTermination()
    expected = rs.hourly_counts(table(spark, tiny, "entregas"))
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(expected)
    total = spark.read.parquet(out).agg(F.sum(F.col("n_ok") + F.col("n_fallo") + F.col("n_sin_dato"))).first()[0]
    assert total == table(spark, tiny, "entregas").count()


def test_many_small_files_make_one_batch(spark, tiny, scratch):
    table(spark, tiny, "entregas").repartition(5).write.parquet(f"{scratch}/entregas.parquet")
    query = rs.start_hourly_stream(streams._stream(spark, scratch, "entregas", RECEIPT_SCHEMA), f"{scratch}/out", f"{scratch}/ck")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [table(spark, tiny, "entregas").count()]
