"""A small run whose every status, recipient, body and digest was worked out by hand. All people are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from letargo import Policy, RunSettings
from letargo.operators.accounts import attach_manager, keep_first_users, manager_dimension
from letargo.plans.run import NoticeRun, RunInputs
from letargo.policy import MANAGER_SCHEMA, USER_SCHEMA
from letargo.sources.ledger import Ledger

AT = "@example.test"
USERS = [
    (1, 1, "Ana", "ana" + AT, "02/04/2025 00:00", 10),
    (2, 2, "Beto", " BETO@Example.Test ", "01/04/2025 00:00", 10),
    (3, 3, "Carla", "carla" + AT, "03/03/2025 00:00", 10),
    (4, 4, "Dani", "dani" + AT, "02/03/2025 00:00", 20),
    (5, 5, "Eli", "eli" + AT, "01/04/2025 09:30", 20),
    (6, 6, "Fran", "fran" + AT, "31/02/2025 00:00", 30),
    (7, 7, "Gabi", "gabi" + AT, None, None),
    (8, 2, "Beto bis", "beto2" + AT, "29/06/2025 00:00", 20),
    (9, 8, "Hugo", "hugo" + AT, "30/06/2025 08:00", 10),
    (10, 9, "Ivo <b>&", "dani" + AT, "01/01/2025 00:00", 99),
    (11, 10, "Juli", None, "01/01/2025 00:00", 20),
    (12, None, "Kim", "kim" + AT, "01/01/2025 00:00", 10),
    (13, None, "Leo", "leo" + AT, "01/01/2025 00:00", 10),
]
MANAGERS = [
    (1, 10, "Marta", " Marta@Example.Test", None),
    (2, 10, "Marta bis", "otra" + AT, None),
    (3, 20, "Nico", "nico" + AT, None),
    (4, None, "Olga", "olga" + AT, None),
    (5, 30, None, "jefe30" + AT, None),
    (6, 40, "Paz", "paz" + AT, None),
]
TEMPLATES = [
    ("usuario", "{{NOMBRE_USUARIO}}|{{DIAS_INACTIVO}}|{{ESTADO}}|{{ FECHA_LIMITE }}|{{NOMBRE_JEFATURA}}"),
    ("jefatura", "{{NOMBRE_JEFATURA}}|{{N_ENVIADOS}}|{{FILAS_TABLA}}"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("known"))
    seeds = {}
    for audience, address in (("usuario", "carla" + AT), ("jefatura", "nico" + AT)):
        path = f"{folder}/{audience}.csv"
        with open(path, "w") as fh:
            fh.write(f"correo\n\n{address}\n")
        seeds[audience] = Ledger(spark, f"{folder}/ledgers/{audience}", (path,))
    inputs = RunInputs(
        spark.createDataFrame([(*u, None) for u in USERS], USER_SCHEMA).repartition(5),
        spark.createDataFrame(MANAGERS, MANAGER_SCHEMA).repartition(3),
        seeds["usuario"],
        seeds["jefatura"],
        spark.createDataFrame(TEMPLATES, "nombre string, html string"),
    )
    run = NoticeRun(spark, inputs, Policy(dt.date(2025, 6, 30)), RunSettings("run-20250630", "avisos" + AT), folder)
    run.write()
    return run


def test_first_rows_and_managers(run):
    assert sorted(r["_ord"] for r in keep_first_users(run.inputs.users).collect()) == [1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12]
    dimension = manager_dimension(run.inputs.managers)
    assert {tuple(r) for r in dimension.collect()} == {
        (10, "Marta", "marta" + AT), (20, "Nico", "nico" + AT), (30, None, "jefe30" + AT), (40, "Paz", "paz" + AT)
    }
    attached = {r["_ord"]: r["correo_jefatura"] for r in attach_manager(run.inputs.users, dimension).collect()}
    assert len(attached) == 13 and attached[10] is attached[7] is None and attached[4] == "nico" + AT


def test_candidates_and_outcomes(run):
    rows = {r["_ord"]: (r["dias_inactivo"], r["estado"]) for r in run.candidates.collect()}
    gone = {4: 120, 6: 999, 7: 999, 10: 180, 11: 180, 12: 180}
    assert rows == {2: (90, "Inactivo"), 3: (119, "Inactivo"), **{k: (v, "Desactivado") for k, v in gone.items()}}
    audit = {(r["audiencia"], r["id_destinatario"]): r["resultado"] for r in run.audit.read().collect()}
    users = {2: "queued", 3: "skipped", 4: "queued", 6: "queued", 7: "queued", 9: "queued", 10: "undeliverable", None: "queued"}
    managers = {10: "queued", 20: "skipped", 30: "queued", 99: "undeliverable"}
    assert audit == {**{("usuario", k): v for k, v in users.items()}, **{("jefatura", k): v for k, v in managers.items()}}


def test_summary_order_and_bodies(run):
    summary = {r["id_jefatura"]: (r["etiqueta"], r["correo_jefatura"], r["n_candidatos"]) for r in run.summary.collect()}
    assert summary == {10: ("Marta", "marta" + AT, 3), 20: ("Nico", "nico" + AT, 2), 30: ("Jefatura 30", "jefe30" + AT, 1), 99: ("Jefatura 99", None, 1)}
    sent = [(r["id_destinatario"], r["html"]) for r in run.outbox.read().orderBy("orden").collect()]
    row = "<tr><td>{}</td><td>{}</td><td>{}</td><td>{}</td></tr>".format
    assert sent == [
        (2, "Beto|90|Inactivo|14/07/2025|Marta"),
        (4, "Dani|120|Desactivado|14/07/2025|Nico"),
        (6, "Fran|999|Desactivado|14/07/2025|Jefatura 30"),
        (7, sent[3][1]),
        (9, "Ivo &lt;b&gt;&amp;|180|Desactivado|14/07/2025|Jefatura 99"),
        (None, "Kim|180|Desactivado|14/07/2025|Marta"),
        (10, "Marta|3|" + row(2, "Beto", 90, "Inactivo") + row(3, "Carla", 119, "Inactivo") + row("", "Kim", 180, "Desactivado")),
        (30, "Jefatura 30|1|" + row(6, "Fran", 999, "Desactivado")),
    ]
    assert sent[3][1].startswith("Gabi|999|Desactivado|14/07/2025|")
    assert [r["orden"] for r in run.dispatch_order().orderBy("orden").collect()] == list(range(1, 9))
