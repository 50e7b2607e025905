"""Notice runs: stored outbox and audit, reruns, delivery follow-up and messages."""

import datetime as dt
import os
import pathlib
from email import message_from_string
from email.header import decode_header, make_header

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from letargo.jobs import notices
from letargo.plans.run import CANDIDATE_FIELDS, NoticeRun, RunInputs
from letargo.policy import Policy, RunSettings, SchemaError
from letargo.session import table
from letargo.sources.ledger import Ledger, scan_ledger
from letargo.sources.runs import RunTable


def keys(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_rerun_replaces_and_keeps_other_runs(spark, tiny, scratch):
    run = notices.standard_run(spark, tiny, scratch)
    first = keys(run.write(), "audiencia", "id_destinatario", "message_id", "orden")
    other = notices.standard_run(spark, tiny, scratch, run_id="run-otra")
    other.write()
    again = keys(run.write(), "audiencia", "id_destinatario", "message_id", "orden")
    assert first == again
    stored = run.outbox.read()
    assert stored.where(F.col("run_id") == run.run_id).count() == len(first)
    assert stored.where(F.col("run_id") == "run-otra").count() == len(first)
    orders = sorted(o for *_, o in first)
    assert orders == list(range(1, len(first) + 1))


def test_audience_without_rows_is_removed_on_rerun(spark, tiny, scratch):
    run = notices.standard_run(spark, tiny, scratch)
    run.write()
    managers_ledger = Ledger(spark, f"{scratch}/ledgers/jefatura", (f"{tiny}/notificados_jefatura.parquet",))
    everyone = run.summary.select(F.col("correo_jefatura").alias("correo")).where("correo is not null")
    managers_ledger.append(everyone, "todos")
    rerun = notices.standard_run(spark, tiny, scratch)
    stored = rerun.write()
    assert stored.where(F.col("audiencia") == "jefatura").count() == 0
    assert stored.where(F.col("audiencia") == "usuario").count() > 0


def test_ledgers_untouched_by_a_run(spark, tiny, scratch):
    run = notices.standard_run(spark, tiny, scratch)
    before = run.inputs.user_ledger.read().count()
    run.write()
    assert run.inputs.user_ledger.read().count() == before
    assert not os.path.exists(f"{scratch}/ledgers/usuario")


def test_validation_before_any_write(spark, tiny, scratch):
    users = table(spark, tiny, "usuarios").drop("ultimo_login")
    inputs = RunInputs(
        users=users,
        managers=table(spark, tiny, "jefaturas"),
        user_ledger=Ledger(spark, f"{scratch}/l1"),
        manager_ledger=Ledger(spark, f"{scratch}/l2"),
        templates=table(spark, tiny, "plantillas"),
    )
    with pytest.raises(SchemaError):
        NoticeRun(spark, inputs, Policy(dt.date(2026, 7, 1)), RunSettings("run-x", "a@b"), scratch)
    assert os.listdir(scratch) == []


def test_next_run_skips_delivered_addresses(spark, tiny):
    second = notices.next_run_queue(spark, tiny)
    receipts = table(spark, tiny, "entregas")
    assert second.count() > 0
    delivered = (
        receipts.where("run_id = 'run-20260701' and ok").select("audiencia", "id_destinatario").distinct()
    )
    returned = second.join(delivered, ["audiencia", "id_destinatario"], "inner")
    assert returned.count() == 0


def test_built_messages_parse_back(spark, tiny):
    rows = notices.build_messages(spark, tiny).collect()
    assert rows
    banner = table(spark, tiny, "recursos").where("nombre = 'banner.png'").first()["contenido"]
    for r in rows[:200]:
        msg = message_from_string(r["mime"])
        assert msg["From"] == r["remitente"] and msg["To"] == r["destinatario"]
        assert str(make_header(decode_header(msg["Subject"]))) == r["asunto"]
        alt, img = msg.get_payload()
        (html,) = alt.get_payload()
        assert html.get_payload(decode=True).decode("utf-8") == r["html"]
        assert img.get_payload(decode=True) == bytes(banner)


def test_messages_without_banner(spark, tiny, scratch):
    run = notices.standard_run(spark, tiny, scratch)
    run.inputs.resources = table(spark, tiny, "recursos").where("nombre = 'otro.png'")
    rows = run.messages(with_order=False).select("mime", "tiene_banner").collect()
    assert rows and not any(r["tiene_banner"] for r in rows)
    assert all(len(message_from_string(r["mime"]).get_payload()) == 1 for r in rows[:50])


def test_user_bodies_bind_every_placeholder(spark, tiny):
    rows = notices.render_user_notices(spark, tiny).collect()
    assert rows
    for r in rows[:100]:
        assert "{{" not in r["html"] and "15/07/2026" in r["html"] and "cid:bannerimage" in r["html"]


def test_missing_ledger_reads_empty_and_is_created(spark, scratch):
    assert scan_ledger(spark, f"{scratch}/no-such-ledger.parquet").count() == 0
    ledger = Ledger(spark, f"{scratch}/nuevo")
    assert ledger.read().count() == 0
    # Made-up address for the test.
    ledger.append(spark.createDataFrame([("a@x.test",)], "correo string"), "uno")
    assert [r[0] for r in ledger.scan().collect()] == ["a@x.test"]
    assert spark.read.parquet(f"{scratch}/nuevo/lote=uno").columns == ["correo"]
    assert ledger.append(spark.createDataFrame([], "correo string")) is None


def test_digest_sizes_match_stored_messages(spark, tiny):
    sizes = {r["id_jefatura"]: r for r in notices.digest_sizes(spark, tiny).collect()}
    msgs = notices.build_messages(spark, tiny).where("audiencia = 'jefatura'").collect()
    assert sizes and set(sizes) == {m["id_destinatario"] for m in msgs}
    for m in msgs:
        assert sizes[m["id_destinatario"]]["bytes_html"] == len(m["html"].encode("utf-8"))
        assert sizes[m["id_destinatario"]]["bytes_mime"] == len(m["mime"].encode("utf-8"))


def test_a_run_stores_each_audience_by_itself(spark, tiny, scratch, monkeypatch):
    calls = []
    write = RunTable.write_run
    monkeypatch.setattr(RunTable, "write_run", lambda table, rows, run_id, audiences=None: calls.append((table.root, audiences)) or write(table, rows, run_id, audiences))
    run = notices.standard_run(spark, tiny, scratch)
    stored = run.write()
    assert [audiences for root, audiences in calls if root.endswith("outbox")] == [("usuario",), ("jefatura",)]
    places = sorted(r["orden"] for r in stored.select("orden").collect())
    assert places == list(range(1, len(places) + 1))


def test_stored_bodies_have_no_copies_in_dictionaries_or_statistics(spark, tiny, scratch):
    run = notices.standard_run(spark, tiny, scratch)
    run.write()
    files = list(pathlib.Path(run.outbox.root).rglob("*.parquet"))
    assert files
    for file in files:
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {c.path_in_schema: c for c in map(group.column, range(group.num_columns))}
        for name in ("html", "mime"):
            assert not columns[name].has_dictionary_page and columns[name].statistics is None
        assert columns["id_destinatario"].statistics is not None


def test_staged_candidates_hold_only_what_a_run_reads(spark, tiny, scratch):
    assert "area" in table(spark, tiny, "usuarios").columns
    assert tuple(notices.standard_run(spark, tiny, scratch).candidates.columns) == CANDIDATE_FIELDS


def test_the_audit_stores_no_message_ids_but_gives_those_of_the_outbox(spark, tiny, scratch):
    run = notices.standard_run(spark, tiny, scratch)
    sent = keys(run.write(), "audiencia", "id_destinatario", "message_id")
    queued = run.audit.read(run.run_id).where(F.col("resultado") == "queued")
    assert sent and keys(queued, "audiencia", "id_destinatario", "message_id") == sent
    assert "message_id" not in spark.read.parquet(run.audit.root).columns


def test_bodies_read_back_are_stored_again_without_spare_copies(spark, tiny, scratch):
    run = notices.standard_run(spark, tiny, scratch)
    run.write().write.parquet(f"{scratch}/copia")
    assert spark.conf.get("spark.sql.inMemoryColumnarStorage.hugeVectorThreshold") == "1m"
    for file in pathlib.Path(f"{scratch}/copia").glob("*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {c.path_in_schema: c for c in map(group.column, range(group.num_columns))}
        assert not any(columns[c].has_dictionary_page or columns[c].statistics for c in ("html", "mime"))
