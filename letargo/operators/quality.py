"""Row validation: every defect of every raw user row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letargo.functions.dates import with_login
from letargo.functions.text import normalize_email, strip_space

# Defect codes, in the order they are listed for a row.
DEFECTS = (
    "id_nulo",
    "id_repetido",
    "login_vacio",
    "login_invalido",
    "login_futuro",
    "correo_vacio",
    "jefatura_nula",
    "jefatura_desconocida",
)


def user_defects(users: DataFrame, managers: DataFrame, as_of: dt.date, order: str = "_ord") -> DataFrame:
    """One row per user row and defect: (_ord, motivo, id_usuario).

    Repeats are found by joining on the unique position of each id's first
    row (a partial aggregate), not by a window over the id, so a hot id
    never lands in one task.
    """
    firsts = users.groupBy("id_usuario").agg(F.min(order).alias("__first")).select(
        F.col("__first"), F.lit(True).alias("__is_first")
    )
    known = (
        managers.select(F.col("id_jefatura").alias("__known"))
        .where(F.col("__known").isNotNull())
        .distinct()
        .withColumn("__is_known", F.lit(True))
    )
    rows = with_login(users, "ultimo_login", "__login").join(firsts, users[order] == firsts["__first"], "left").join(
        known, F.col("id_jefatura") == F.col("__known"), "left"
    )
    text = strip_space(F.col("ultimo_login"))
    login = F.col("__login")
    empty_login = F.col("ultimo_login").isNull() | (text == "")
    midnight = F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz")
    checks = {
        "id_nulo": F.col("id_usuario").isNull(),
        "id_repetido": F.col("__is_first").isNull(),
        "login_vacio": empty_login,
        "login_invalido": ~empty_login & login.isNull(),
        "login_futuro": login > midnight,
        "correo_vacio": normalize_email("correo").isNull(),
        "jefatura_nula": F.col("id_jefatura").isNull(),
        "jefatura_desconocida": F.col("id_jefatura").isNotNull() & F.col("__is_known").isNull(),
    }
    motives = F.array_compact(F.array(*[F.when(checks[d], F.lit(d)) for d in DEFECTS]))
    return rows.select(order, F.explode(motives).alias("motivo"), "id_usuario")
