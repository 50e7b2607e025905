"""Run parameters, table schemas and input validation."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Account status labels, from least to most idle.
ACTIVE = "Activo"
INACTIVE = "Inactivo"
DEACTIVATED = "Desactivado"
DORMANT_STATUSES = (INACTIVE, DEACTIVATED)

# Audience labels used in the outbox, the audit and delivery receipts.
USER_AUDIENCE = "usuario"
MANAGER_AUDIENCE = "jefatura"

# Day-first login formats, tried in this order; d, M and H take one or two
# digits, years exactly four.
DEFAULT_LOGIN_FORMATS = (
    "d/M/yyyy H:mm:ss",
    "d/M/yyyy H:mm",
    "d/M/yyyy",
    "d-M-yyyy",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
)

USER_REQUIRED = ("id_usuario", "nombre", "correo", "ultimo_login", "id_jefatura")
MANAGER_REQUIRED = ("id_jefatura", "nombre", "correo")

USER_SCHEMA = T.StructType(
    [
        T.StructField("_ord", T.LongType()),
        T.StructField("id_usuario", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("correo", T.StringType()),
        T.StructField("ultimo_login", T.StringType()),
        T.StructField("id_jefatura", T.LongType()),
        T.StructField("area", T.StringType()),
    ]
)

MANAGER_SCHEMA = T.StructType(
    [
        T.StructField("_ord", T.LongType()),
        T.StructField("id_jefatura", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("correo", T.StringType()),
        T.StructField("sede", T.StringType()),
    ]
)

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("audiencia", T.StringType()),
        T.StructField("id_destinatario", T.LongType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("recibido_en", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Policy:
    """Thresholds and dates that decide who is dormant.

    ``as_of`` is the run date; idle days are counted to its midnight.
    """

    as_of: dt.date
    inactive_days: int = 90
    deactivated_days: int = 120
    missing_days: int = 999
    grace_days: int = 14
    deadline_format: str = "dd/MM/yyyy"
    login_formats: tuple[str, ...] = DEFAULT_LOGIN_FORMATS

    def __post_init__(self) -> None:
        if isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", dt.date.fromisoformat(self.as_of))
        if not 0 <= self.inactive_days <= self.deactivated_days:
            raise ValueError("thresholds must satisfy 0 <= inactive <= deactivated")


@dataclass(frozen=True)
class RunSettings:
    """Identity and headers of one notice run."""

    run_id: str
    sender: str
    user_subject: str = "Notificación de Inactividad"
    manager_subject: str = "Resumen de Cuentas Inactivas"
    banner_name: str = "banner.png"
    banner_cid: str = "bannerimage"
    escape: bool = True

    def __post_init__(self) -> None:
        check_run_id(self.run_id)


def check_run_id(run_id: str) -> str:
    """Run ids name storage folders, so only a safe character set is allowed."""
    if not run_id or any(not (c.isascii() and (c.isalnum() or c in "._-")) for c in run_id):
        raise ValueError(f"run_id {run_id!r} must use only letters, digits, '.', '_' or '-'")
    return run_id


class SchemaError(ValueError):
    """An input table lacks a required column or has the wrong type for it."""


def require_columns(df: DataFrame, required, name: str, types: T.StructType | None = None) -> None:
    """Fail fast, before any row is read, when ``df`` lacks required columns.

    When ``types`` is given, required columns must also have the declared type.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in fields]
    if missing:
        raise SchemaError(f"{name} lacks required columns: {', '.join(missing)}")
    if types is not None:
        declared = {f.name: f.dataType for f in types.fields}
        wrong = [
            f"{c} is {fields[c].simpleString()}, expected {declared[c].simpleString()}"
            for c in required
            if c in declared and fields[c] != declared[c]
        ]
        if wrong:
            raise SchemaError(f"{name} has columns of the wrong type: {'; '.join(wrong)}")
