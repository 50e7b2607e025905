"""Recipients across runs, on hand-made rows with expected values worked out by hand."""

import datetime as dt

from letargo.jobs.recipients import repair_ledgers
from letargo.functions.dates import idle_days
from letargo.operators import recipients
from letargo.operators.accounts import with_parsed_login
from letargo.policy import Policy
from letargo.sources.ledger import Ledger

RECEIPTS = "run_id string, audiencia string, id_destinatario long, ok boolean, error string"
ADDRESSES = "audiencia string, id_destinatario long, correo string"


def test_only_lasting_refusals_make_a_recipient_unreachable(spark):
    rows = [
        ("r1", "usuario", 1, False, " 550 no such user"), ("r1", "usuario", 1, False, "550 no such user"), ("r2", "usuario", 1, False, "554 refused"),
        ("r3", "usuario", 1, None, None), (None, "usuario", 1, False, "550 again"),
        ("r1", "usuario", 2, False, "550 no such user"), ("r2", "usuario", 2, True, None),  # reached later
        ("r1", "usuario", 3, False, "450 busy"), ("r1", "usuario", 4, None, "550 unknown outcome"), ("r1", "usuario", None, False, "550 nobody"),
        ("r1", "jefatura", 2, False, "552 full"),
    ]
    addresses = spark.createDataFrame([("usuario", 1, "a@x.test"), ("usuario", 2, "b@x.test")], ADDRESSES)
    found = recipients.unreachable(spark.createDataFrame(rows, RECEIPTS), addresses)
    assert sorted(tuple(r) for r in found.collect()) == [("jefatura", 2, None, 1, ["552"]), ("usuario", 1, "a@x.test", 2, ["550", "554"])]


def test_a_repair_appends_lost_addresses_once(spark, scratch):
    rows = [
        ("r1", "usuario", 1, True, None), ("r2", "usuario", 2, True, None), ("r2", "usuario", 2, True, None),  # 1 and 2 share an address
        ("r1", "usuario", 3, True, None),  # stored already
        ("r1", "usuario", 4, False, "550"), ("open", "usuario", 5, True, None), ("r1", "usuario", 6, True, None), (None, "usuario", 5, True, None),
        ("r1", "jefatura", 3, True, None),  # stored for users, not for managers
    ]
    receipts = spark.createDataFrame(rows, RECEIPTS)
    addresses = spark.createDataFrame(
        [("usuario", i, a) for i, a in [(1, "a"), (2, "a"), (3, "c"), (4, "d"), (5, "e"), (6, None)]] + [("jefatura", 3, "c")], ADDRESSES
    )
    ledgers = {a: Ledger(spark, f"{scratch}/{a}") for a in ("usuario", "jefatura")}
    ledgers["usuario"].append(spark.createDataFrame([("c",), ("A",)], "correo string"))
    first = repair_ledgers(ledgers, receipts, addresses, "open", f"{scratch}/1")
    assert sorted(tuple(r) for r in first.collect()) == [("jefatura", "c", 1, "r1"), ("usuario", "a", 2, "r2")]
    assert repair_ledgers(ledgers, receipts, addresses, "open", f"{scratch}/2").count() == 0
    assert {a: sorted(r[0] for r in ledger.read().collect()) for a, ledger in ledgers.items()} == {"usuario": ["A", "a", "c"], "jefatura": ["c"]}


def test_dormancy_after_the_last_notice_is_unannounced(spark):
    logins = [(1, dt.datetime(2026, 4, 1, 9, 30)), (2, dt.datetime(2026, 4, 1)), (3, None), (4, dt.datetime(2026, 1, 1))]
    dormant = spark.createDataFrame([(i, 9, f"u{i}", at) for i, at in logins], "id_usuario long, id_jefatura long, correo string, ultimo_login timestamp_ntz")
    managers = spark.createDataFrame([(0, 9, "Ana", "m9")], "_ord long, id_jefatura long, nombre string, correo string")
    receipts = spark.createDataFrame(
        [("run-20260630", "usuario", 1, True, None), ("run-20260630", "usuario", 2, True, None), ("run-20260601", "usuario", 3, True, None),
         ("run-20260701", "usuario", 4, True, None), ("run-20269999", "usuario", 4, True, None), ("run-20260401", "jefatura", 9, True, None)],
        RECEIPTS,
    )
    ledgers = {"usuario": spark.createDataFrame([("u1",), ("u2",), ("u3",), ("u4",)], "correo string"), "jefatura": spark.createDataFrame([("m9",)], "correo string")}
    found = recipients.unannounced(dormant, managers, receipts, ledgers, Policy(dt.date(2026, 7, 1)))
    april = dt.date(2026, 4, 1)
    assert sorted(tuple(r) for r in found.select("audiencia", "id_usuario", "inactiva_desde", "ultimo_aviso").collect()) == [
        ("jefatura", 1, dt.date(2026, 7, 1), april),
        ("jefatura", 2, dt.date(2026, 6, 30), april),
        ("usuario", 1, dt.date(2026, 7, 1), dt.date(2026, 6, 30)),
        ("usuario", 4, april, None),
    ]


def test_recent_use_is_found_without_parsing_logins_in_filters(spark, capsys):
    rows = [(1, "1/1/2025"), (1, "30/6/2026"), (1, "2/6/2026"), (2, "1/1/2025"), (2, "no date"), (3, None), (None, "30/6/2026")]
    policy = Policy(dt.date(2026, 7, 1))
    users = with_parsed_login(spark.createDataFrame(rows, "id_usuario long, ultimo_login string"), policy)
    dormant = spark.createDataFrame([(i, f"u{i}", "Desactivado", 546) for i in (1, 2, 3)], "id_usuario long, correo string, estado string, dias_inactivo int")
    ledger = spark.createDataFrame([("u2",)], "correo string")
    idle = idle_days("login", policy.as_of, policy.missing_days) >= policy.inactive_days
    found = recipients.false_alarms(users, dormant, ledger, idle)
    assert [tuple(r) for r in found.collect()] == [(1, "Desactivado", 546, dt.datetime(2026, 6, 30), True)]
    capsys.readouterr()
    found.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "translate" in plan and not any("translate" in line for line in plan.splitlines() if line.startswith("Condition"))
