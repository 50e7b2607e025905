"""Message bodies, complete MIME messages and the inline banner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letargo.functions.dates import deadline_text
from letargo.functions.mime import inline_image_part, message
from letargo.functions.status import manager_label
from letargo.functions.template import Template
from letargo.policy import Policy


def user_notice_html(template: Template, policy: Policy, banner_cid: str, escape=True) -> Column:
    """The body of a user notice, from dormant-account columns."""
    bindings = {
        "NOMBRE_USUARIO": F.col("nombre"),
        "DIAS_INACTIVO": F.col("dias_inactivo"),
        "ESTADO": F.col("estado"),
        "FECHA_LIMITE": deadline_text(policy.as_of, policy.grace_days, policy.deadline_format),
        "NOMBRE_JEFATURA": manager_label("nombre_jefatura", "id_jefatura"),
        "BANNER_CID": F.lit(banner_cid),
    }
    return template.render(bindings, escape=escape)


def manager_digest_html(template: Template, banner_cid: str, escape=True) -> Column:
    """The body of a manager digest, from summary and digest-row columns.

    The member rows are already escaped and go in as they are.
    """
    bindings = {
        "NOMBRE_JEFATURA": F.col("etiqueta"),
        "N_ENVIADOS": F.col("n_candidatos"),
        "FILAS_TABLA": F.col("filas"),
        "BANNER_CID": F.lit(banner_cid),
    }
    return template.render(bindings, escape=escape, raw=("FILAS_TABLA",))


def banner_part(resources: DataFrame, name: str, cid: str) -> Column:
    """The MIME part of the named inline image as a scalar, null without one.

    Resource names are unique, so the subquery yields at most one value; it is
    evaluated once per query.
    """
    one = resources.where(F.col("nombre") == name).select(
        inline_image_part("contenido", name, cid).alias("part")
    )
    return one.agg(F.max("part")).scalar()


def with_mime(messages: DataFrame, subject_by_audience: dict, image: Column | None) -> DataFrame:
    """Add ``mime`` (and ``tiene_banner``) to rows with remitente, destinatario and html.

    The subject is a run parameter per audience, encoded once when the plan
    is built; the image part is attached last, after all shuffles.
    """
    mime = None
    for audience, subject in subject_by_audience.items():
        m = message(F.col("remitente"), F.col("destinatario"), subject, F.col("html"), image)
        mime = F.when(F.col("audiencia") == audience, m) if mime is None else mime.when(F.col("audiencia") == audience, m)
    has_image = image.isNotNull() if image is not None else F.lit(False)
    return messages.withColumn("mime", mime).withColumn("tiene_banner", has_image)
