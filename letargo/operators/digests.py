"""Per-manager digests: counts, labels and the HTML rows of their members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letargo.functions.status import manager_label
from letargo.functions.text import as_text, html_escape
from letargo.operators.ledgers import flag_notified

# Rows of one digest are first joined within blocks of 2**16 consecutive
# input positions, in parallel, and the blocks are then joined in order.
DEFAULT_BLOCK_BITS = 16


def manager_summary(dormant: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Per non-null manager id: dormant user count, name, address and label.

    Ids unknown to the manager table still form a group, with null name and
    address. Counts come from a map-side partial aggregate, so a manager that
    holds a large share of users costs one row per map task; the manager
    columns are joined afterwards, one row per group.
    """
    grouped = dormant.where(F.col("id_jefatura").isNotNull())
    if dimension is None:
        summary = grouped.groupBy("id_jefatura").agg(
            F.count(F.lit(1)).alias("n_candidatos"),
            F.min_by("nombre_jefatura", "_ord").alias("nombre_jefatura"),
            F.min_by("correo_jefatura", "_ord").alias("correo_jefatura"),
        )
    else:
        counts = grouped.groupBy("id_jefatura").agg(F.count(F.lit(1)).alias("n_candidatos"))
        summary = counts.join(dimension, "id_jefatura", "left")
    return summary.select(
        "id_jefatura",
        "n_candidatos",
        "nombre_jefatura",
        "correo_jefatura",
        manager_label("nombre_jefatura", "id_jefatura").alias("etiqueta"),
    )


def member_row(escape: bool = True) -> Column:
    """One '<tr>' of four cells: user id, name, idle days and status."""
    cells = [F.col("id_usuario"), F.col("nombre"), F.col("dias_inactivo"), F.col("estado")]
    parts: list[Column] = [F.lit("<tr>")]
    for c in cells:
        value = as_text(c)
        parts += [F.lit("<td>"), html_escape(value) if escape else value, F.lit("</td>")]
    parts.append(F.lit("</tr>"))
    return F.concat(*parts)


def _ordered_join(items: Column, key: str, text: str) -> Column:
    """Concatenate ``text`` fields of a list of structs in ascending ``key``."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x[text]), "")


def digest_rows(dormant: DataFrame, escape: bool = True, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """Per non-null manager id: member count and the members' rows in input order.

    No member is left out. Work is split in two aggregation levels: rows are
    sorted and joined within blocks of consecutive input positions of one
    manager (many small groups, spread over all tasks), then the per-block
    strings of a manager are joined in block order. A manager holding a large
    share of users therefore sorts only block keys in its final group; the
    finished digest is still one value and must fit in one row.
    """
    members = dormant.where(F.col("id_jefatura").isNotNull()).select(
        "id_jefatura", "_ord", member_row(escape).alias("fila")
    )
    blocks = members.groupBy("id_jefatura", F.shiftright("_ord", block_bits).alias("bloque")).agg(
        F.count(F.lit(1)).alias("n"),
        _ordered_join(F.collect_list(F.struct("_ord", "fila")), "_ord", "fila").alias("texto"),
    )
    return blocks.groupBy("id_jefatura").agg(
        F.sum("n").alias("n_miembros"),
        _ordered_join(F.collect_list(F.struct("bloque", "texto")), "bloque", "texto").alias("filas"),
    )


def member_outcomes(dormant: DataFrame, user_ledger: DataFrame) -> DataFrame:
    """Per manager group: members without address, skipped by the ledger, or queued."""
    members = flag_notified(dormant.where(F.col("id_jefatura").isNotNull()), user_ledger, "correo")
    no_address = F.col("correo").isNull()
    skipped = ~no_address & F.col("en_registro")
    return members.groupBy("id_jefatura").agg(
        F.count(F.lit(1)).alias("n_candidatos"),
        F.count(F.when(no_address, 1)).alias("n_sin_direccion"),
        F.count(F.when(skipped, 1)).alias("n_omitidos"),
        F.count(F.when(~no_address & ~skipped, 1)).alias("n_en_cola"),
    )
