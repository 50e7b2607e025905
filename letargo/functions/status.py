"""Account status and manager labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from letargo.policy import ACTIVE, DEACTIVATED, INACTIVE


def classify_status(days: Column | str, inactive_days: int = 90, deactivated_days: int = 120) -> Column:
    """'Desactivado' from ``deactivated_days``, 'Inactivo' from ``inactive_days``, else 'Activo'."""
    d = F.col(days) if isinstance(days, str) else days
    return (
        F.when(d >= deactivated_days, F.lit(DEACTIVATED))
        .when(d >= inactive_days, F.lit(INACTIVE))
        .otherwise(F.lit(ACTIVE))
    )


def manager_label(name: Column | str, manager_id: Column | str) -> Column:
    """The manager's name, or 'Jefatura <id>' when the name is null or empty.

    A name of only spaces is kept as it is. Null when both are null.
    """
    n = F.col(name) if isinstance(name, str) else name
    i = F.col(manager_id) if isinstance(manager_id, str) else manager_id
    return F.coalesce(F.nullif(n, F.lit("")), F.concat(F.lit("Jefatura "), i.cast("string")))
