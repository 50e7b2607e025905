"""Approximate answers against brute force, layout invariance and plan shape."""

import datetime as dt
import math

from pyspark.sql import functions as F

from letargo.jobs import reports
from letargo.operators.accounts import keep_first_users
from letargo.operators.digests import digest_rows
from letargo.operators.ordering import ordinal
from letargo.plans.dormant import classified_users, dormant_accounts
from letargo.policy import Policy
from letargo.session import table
from letargo.functions.text import normalize_email
from tests.oracle import rows_of_spark

POLICY = Policy(dt.date(2026, 7, 1))


def test_quantiles_within_rank_bound(spark, small):
    got = {r["id_jefatura"]: r for r in reports.idle_days_quantiles_approx(spark, small).collect()}
    classified = classified_users(table(spark, small, "usuarios"), POLICY).where("ultimo_login is not null")
    groups = {}
    for r in classified.select("id_jefatura", "dias_inactivo").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n_usuarios"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_addresses_within_five_percent(spark, small):
    got = {r["area"]: r["n_aprox"] for r in reports.distinct_addresses_approx(spark, small).collect()}
    firsts = keep_first_users(table(spark, small, "usuarios"))
    exact = {
        r[0]: r[1]
        for r in firsts.groupBy("area").agg(F.countDistinct(normalize_email("correo"))).collect()
    }
    assert set(got) == set(exact)
    for area, n in exact.items():
        assert abs(got[area] - n) <= 0.05 * n


def test_hot_managers_bounds(spark, odd):
    got = {r["id_jefatura"]: r["cuota"] for r in reports.hot_managers_approx(spark, odd).collect()}
    firsts = keep_first_users(table(spark, odd, "usuarios")).where("id_jefatura is not null")
    total = firsts.count()
    shares = {r[0]: r[1] / total for r in firsts.groupBy("id_jefatura").count().collect()}
    assert {k for k, s in shares.items() if s >= 0.05} <= set(got)
    assert all(shares[k] >= 0.04 and abs(got[k] - shares[k]) <= 0.1 * shares[k] for k in got)


def test_digest_rows_ignore_storage_layout(spark, small):
    dormant = dormant_accounts(table(spark, small, "usuarios"), table(spark, small, "jefaturas"), POLICY)
    base = rows_of_spark(digest_rows(dormant))
    shuffled = dormant.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    assert rows_of_spark(digest_rows(shuffled, block_bits=4)) == base


def test_keep_first_ignores_storage_layout(spark, odd):
    users = table(spark, odd, "usuarios")
    base = rows_of_spark(keep_first_users(users))
    assert rows_of_spark(keep_first_users(users.repartition(11, F.rand(1)))) == base


def test_ordinal_consecutive_over_many_partitions(spark, scratch):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(9)
    ranked = ordinal(df, "k", f"{scratch}/orden").select("k", "orden").collect()
    by_key = sorted(ranked)
    assert [o for _, o in by_key] == list(range(1, 5001))


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_hot_paths_stay_in_the_jvm_and_partitioned(spark, small, capsys):
    plan = dormant_accounts(table(spark, small, "usuarios"), table(spark, small, "jefaturas"), POLICY)
    text = plan_text(plan, capsys)
    assert "EvalPython" not in text
    assert "SinglePartition" not in text
    assert "WindowGroupLimit" in text
    scan = table(spark, small, "usuarios").select("id_usuario").where("id_jefatura = 1")
    assert "PushedFilters: [IsNotNull(id_jefatura), EqualTo(id_jefatura,1)]" in plan_text(scan, capsys)


def test_results_do_not_depend_on_session_time_zone(spark, small):
    from letargo.operators.quality import user_defects
    from letargo.streaming.receipts import hourly_counts

    def compute():
        users, managers = table(spark, small, "usuarios"), table(spark, small, "jefaturas")
        return (
            rows_of_spark(dormant_accounts(users, managers, POLICY)),
            rows_of_spark(user_defects(users, managers, POLICY.as_of)),
            rows_of_spark(hourly_counts(table(spark, small, "entregas"))),
        )

    base = compute()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
        assert compute() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_accounts_in_use_are_deduplicated_without_their_details(spark):
    # Id 1 was last used long ago on its first row and recently on the second; id 2 the other way round.
    rows = [(1, 1, "a", "a@x.test", "01/01/2025 10:00", 7), (2, 1, "b", "b@x.test", "30/06/2026 10:00", 7)]
    rows += [(3, 2, "c", "c@x.test", "30/06/2026 10:00", 7), (4, 2, "d", "d@x.test", "01/01/2025 10:00", 7)]
    users = spark.createDataFrame(rows, "_ord long, id_usuario long, nombre string, correo string, ultimo_login string, id_jefatura long")
    firsts = classified_users(users, POLICY, dormant_details=True).orderBy("_ord").select("_ord", "nombre", "correo", "id_jefatura").collect()
    assert [tuple(r) for r in firsts] == [(1, "a", "a@x.test", 7), (3, None, None, None)]
    managers = spark.createDataFrame([(1, 7, "m", "m@x.test")], "_ord long, id_jefatura long, nombre string, correo string")
    assert [r["nombre"] for r in dormant_accounts(users, managers, POLICY).collect()] == ["a"]
