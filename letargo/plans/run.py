"""A notice run: candidates, user notices, manager digests, outbox and audit.

The run validates its inputs when it is built, before anything is read or
written. Dormant candidates are computed once and staged as a table, because both
branches (user notices and manager digests) and the audit read them. Ledger
exclusions happen before any rendering, so skipped recipients cost no HTML.
The inline banner is attached last, after every shuffle.
"""

from __future__ import annotations

import dataclasses
import functools
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letargo.functions.template import load_template
from letargo.operators.accounts import check_managers, check_users, manager_dimension
from letargo.operators.audit import message_id, pending_audit
from letargo.operators.digests import digest_rows, manager_summary
from letargo.operators.ledgers import exclude_notified
from letargo.operators.messages import banner_part, manager_digest_html, user_notice_html, with_mime
from letargo.operators.ordering import ordinal
from letargo.plans.dormant import dormant_accounts
from letargo.policy import MANAGER_AUDIENCE, USER_AUDIENCE, Policy, RunSettings
from letargo.session import materialize
from letargo.sources import runs
from letargo.sources.ledger import Ledger

# What the bodies of notices and digests are rendered from, besides a digest's member rows.
USER_FIELDS = ("nombre", "dias_inactivo", "estado", "id_jefatura", "nombre_jefatura")
MANAGER_FIELDS = ("etiqueta", "n_candidatos")
AUDIENCES = (USER_AUDIENCE, MANAGER_AUDIENCE)
# What a run reads of its dormant accounts; other columns are neither shuffled nor staged.
CANDIDATE_FIELDS = ("_ord", "id_usuario", "correo", *USER_FIELDS)


@dataclass
class RunInputs:
    users: DataFrame
    managers: DataFrame
    user_ledger: Ledger
    manager_ledger: Ledger
    templates: DataFrame
    resources: DataFrame | None = None


class NoticeRun:
    """One run of the notice job, storing its outbox and audit under ``folder``."""

    def __init__(self, spark: SparkSession, inputs: RunInputs, policy: Policy, settings: RunSettings, folder: str):
        check_users(inputs.users)
        check_managers(inputs.managers)
        self.spark = spark
        self.inputs = inputs
        self.policy = policy
        self.settings = settings
        self.folder = folder
        self.outbox = runs.outbox(spark, f"{folder}/outbox")
        self.audit = runs.audit(spark, f"{folder}/audit")

    def stage_path(self, name: str) -> str:
        """A new folder for an intermediate table of this run."""
        return f"{self.folder}/etapas/{self.run_id}/{name}-{uuid.uuid4().hex[:8]}"

    @property
    def run_id(self) -> str:
        return self.settings.run_id

    def rerun(self, run_id: str) -> NoticeRun:
        """Another run on the same inputs and date, stored beside this one.

        Users, managers and run date are unchanged, so the new run starts from
        this run's staged candidates instead of classifying every user again;
        ledgers are read afresh, so appends made since this run are seen.
        """
        settings = dataclasses.replace(self.settings, run_id=run_id)
        again = NoticeRun(self.spark, self.inputs, self.policy, settings, self.folder)
        again.__dict__["candidates"] = self.candidates
        return again

    @cached_property
    def candidates(self) -> DataFrame:
        """Dormant accounts of the run, materialised once."""
        plan = dormant_accounts(self.inputs.users, self.inputs.managers, self.policy).select(*CANDIDATE_FIELDS)
        return materialize(plan, self.stage_path("candidatos"), compression=runs.COMPRESSION)

    @cached_property
    def summary(self) -> DataFrame:
        """One row per manager of dormant users, materialised once: messages and audit both read it."""
        plan = manager_summary(self.candidates, manager_dimension(self.inputs.managers))
        return materialize(plan, self.stage_path("jefaturas"))

    def _subjects(self) -> dict:
        return {USER_AUDIENCE: self.settings.user_subject, MANAGER_AUDIENCE: self.settings.manager_subject}

    def user_recipients(self) -> DataFrame:
        """Dormant users with an address not in the user ledger, with what their notice says."""
        addressed = self.candidates.where(F.col("correo").isNotNull())
        queued = exclude_notified(addressed, self.inputs.user_ledger.read(), "correo")
        return queued.select(
            F.lit(USER_AUDIENCE).alias("audiencia"),
            F.col("id_usuario").alias("id_destinatario"),
            F.col("correo").alias("destinatario"),
            F.lit(0).alias("__rank"),
            F.col("_ord").alias("__key"),
            *USER_FIELDS,
        )

    def manager_recipients(self) -> DataFrame:
        """Managers of dormant users with an address not in the manager ledger."""
        addressed = self.summary.where(F.col("correo_jefatura").isNotNull())
        queued = exclude_notified(addressed, self.inputs.manager_ledger.read(), "correo_jefatura")
        return queued.select(
            F.lit(MANAGER_AUDIENCE).alias("audiencia"),
            F.col("id_jefatura").alias("id_destinatario"),
            F.col("correo_jefatura").alias("destinatario"),
            F.lit(1).alias("__rank"),
            F.col("id_jefatura").alias("__key"),
            *MANAGER_FIELDS,
        )

    def recipients(self, audiences=AUDIENCES) -> DataFrame:
        """Everyone the run writes to, before any message is rendered."""
        parts = []
        if USER_AUDIENCE in audiences:
            parts.append(self.user_recipients())
        if MANAGER_AUDIENCE in audiences:
            parts.append(self.manager_recipients())
        return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def _message_columns(self, audience: str, subject: str, html) -> list:
        return [
            F.lit(self.run_id).alias("run_id"),
            "audiencia",
            "id_destinatario",
            "destinatario",
            F.lit(self.settings.sender).alias("remitente"),
            F.lit(subject).alias("asunto"),
            html.alias("html"),
            message_id(self.run_id, audience, "id_destinatario").alias("message_id"),
        ]

    def user_messages(self, recipients: DataFrame | None = None) -> DataFrame:
        """Notices to ``recipients``, by default all users of the run."""
        s = self.settings
        rows = self.user_recipients() if recipients is None else recipients.where(F.col("audiencia") == USER_AUDIENCE)
        html = user_notice_html(load_template(self.inputs.templates, USER_AUDIENCE), self.policy, s.banner_cid, s.escape)
        kept = [c for c in ("orden",) if c in rows.columns]
        return rows.select(*self._message_columns(USER_AUDIENCE, s.user_subject, html), *kept)

    def manager_messages(self, recipients: DataFrame | None = None) -> DataFrame:
        """Digests to ``recipients``, by default all managers of the run.

        Member rows are built only for these managers.
        """
        s = self.settings
        rows = self.manager_recipients() if recipients is None else recipients.where(F.col("audiencia") == MANAGER_AUDIENCE)
        members = self.candidates.join(rows.select(F.col("id_destinatario").alias("id_jefatura")), "id_jefatura", "left_semi")
        digests = digest_rows(members, s.escape).withColumnRenamed("id_jefatura", "id_destinatario")
        html = manager_digest_html(load_template(self.inputs.templates, MANAGER_AUDIENCE), s.banner_cid, s.escape)
        kept = [c for c in ("orden",) if c in rows.columns]
        return rows.join(digests, "id_destinatario", "inner").select(*self._message_columns(MANAGER_AUDIENCE, s.manager_subject, html), *kept)

    def numbered_recipients(self, audiences=AUDIENCES) -> DataFrame:
        """Recipients with ``orden``, their place in delivery: users by input order, then managers by id."""
        return ordinal(self.recipients(audiences), ["__rank", "__key"], self.stage_path("orden"), "orden").drop("__rank", "__key")

    def dispatch_order(self, audiences=AUDIENCES) -> DataFrame:
        """Delivery position of every message."""
        return self.numbered_recipients(audiences).select("audiencia", "id_destinatario", "orden")

    def banner(self):
        if self.inputs.resources is None:
            return None
        return banner_part(self.inputs.resources, self.settings.banner_name, self.settings.banner_cid)

    def messages(self, audiences=AUDIENCES, with_order: bool = True, recipients: DataFrame | None = None) -> DataFrame:
        """Complete messages (with ``mime``, ``tiene_banner`` and ``orden``, null unless asked for).

        Recipients are numbered before anything is rendered, so the bodies of user notices,
        the bulk of a run, are never sorted, shuffled or staged. ``recipients`` may hold them,
        numbered already.
        """
        if with_order and recipients is None:
            recipients = self.numbered_recipients(audiences)
        parts = []
        if USER_AUDIENCE in audiences:
            parts.append(self.user_messages(recipients))
        if MANAGER_AUDIENCE in audiences:
            parts.append(self.manager_messages(recipients))
        bodies = functools.reduce(DataFrame.unionByName, parts)
        if not with_order:
            bodies = bodies.withColumn("orden", F.lit(None).cast("long"))
        return with_mime(bodies, self._subjects(), self.banner())

    def pending_audit(self, audiences=AUDIENCES) -> DataFrame:
        rows = pending_audit(
            self.candidates,
            self.summary,
            self.inputs.user_ledger.read(),
            self.inputs.manager_ledger.read(),
            self.run_id,
        )
        return rows.where(F.col("audiencia").isin(*audiences))

    def write(self, audiences=AUDIENCES) -> DataFrame:
        """Store the run's outbox and audit; returns the stored outbox rows of the run.

        Writing the whole run replaces every stored row of that run id;
        writing some audiences replaces only theirs. Ledgers are not touched.
        Each audience is written by itself: one write for all would first sort
        the finished messages by audience, the largest digests among them.
        """
        whole = tuple(audiences) == AUDIENCES
        recipients = self.numbered_recipients(audiences) if whole else None
        for audience in audiences:
            rows = self.messages((audience,), whole, recipients)
            self.outbox.write_run(rows.select(*self.outbox.columns), self.run_id, (audience,))
        self.audit.write_run(self.pending_audit(audiences), self.run_id, audiences)
        return self.outbox.read(self.run_id)
