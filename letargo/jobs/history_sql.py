"""Reference SQL (DuckDB dialect) of the jobs over dated exports and of ledger compaction.

Views are named like the input tables, as in ``reference_sql``, whose common parts are used here.
"""

from letargo.jobs import reference_sql as base

_VALUES = "row(nombre, correo, ultimo_login, id_jefatura, area)"

# What each export states about each account, null for the table before all exports, then only changes.
_USER_VERSIONS = f"""stated AS (
  SELECT * FROM (
    SELECT id_usuario, NULL::TIMESTAMP AS desde, nombre, correo, ultimo_login, id_jefatura, area FROM usuarios
    QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY _ord) = 1)
  UNION ALL
  SELECT * FROM (
    SELECT id_usuario, exportado_en, nombre, correo, ultimo_login, id_jefatura, area FROM cambios_usuarios
    QUALIFY row_number() OVER (PARTITION BY id_usuario, exportado_en ORDER BY _ord) = 1)
),
changes AS (
  SELECT * FROM stated
  QUALIFY lag({_VALUES}) OVER (PARTITION BY id_usuario ORDER BY desde NULLS FIRST) IS DISTINCT FROM {_VALUES}
    OR row_number() OVER (PARTITION BY id_usuario ORDER BY desde NULLS FIRST) = 1
),
versions AS (
  SELECT id_usuario, row_number() OVER w AS version, desde, lead(desde) OVER w AS hasta,
         nombre, correo, ultimo_login, id_jefatura, area
  FROM changes WINDOW w AS (PARTITION BY id_usuario ORDER BY desde NULLS FIRST)
)"""

USER_HISTORY = f"WITH {_USER_VERSIONS} SELECT * FROM versions"

_LOGINS = f"""logins AS (
  SELECT *, {base._LOGIN} AS login FROM (SELECT *, regexp_replace(ultimo_login, {base._EDGE}, '', 'g') AS t FROM versions)
)"""

NOTICE_FOLLOWUP = f"""WITH {base._MESSAGES_CTE},
{_USER_VERSIONS},
{_LOGINS},
notices AS (SELECT m.* {base._DELIVERED_MSGS} AND m.audiencia = 'usuario'),
used AS (
  SELECT n.id_destinatario AS id_usuario, n.destinatario,
         (SELECT min(login) FROM logins l WHERE l.login >= TIMESTAMP '2026-07-01'
          AND l.id_usuario IS NOT DISTINCT FROM n.id_destinatario) AS primera_actividad
  FROM notices n
)
SELECT *, CASE WHEN primera_actividad IS NULL THEN 'sin_actividad'
               WHEN primera_actividad < TIMESTAMP '2026-07-15' THEN 'a_tiempo' ELSE 'tarde' END AS resultado
FROM used"""

# The second run: the latest version of every user and manager, and the ledgers with all delivered addresses.
RUN_COMPARISON = f"""WITH {base._MESSAGES_CTE},
{_USER_VERSIONS},
{_LOGINS},
ledger AS (
  SELECT 'usuario' AS audiencia, correo FROM notificados_usuario
  UNION ALL SELECT 'jefatura', correo FROM notificados_jefatura
  UNION ALL SELECT m.audiencia, m.destinatario {base._DELIVERED_MSGS}
),
managers AS (
  SELECT id_jefatura, correo FROM (
    SELECT id_jefatura, correo, NULL::TIMESTAMP AS exportado_en, _ord FROM jefaturas
    UNION ALL SELECT id_jefatura, correo, exportado_en, _ord FROM cambios_jefaturas)
  WHERE id_jefatura IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_jefatura ORDER BY exportado_en DESC NULLS LAST, _ord) = 1
),
still AS (
  SELECT * FROM logins WHERE hasta IS NULL AND {base._days('login', '2026-08-03')} >= 90
),
state AS (
  SELECT 'usuario' AS audiencia, id_usuario AS id, {base._email('correo')} AS ahora FROM still
  UNION ALL
  SELECT 'jefatura', s.id_jefatura, {base._email('m.correo')}
  FROM (SELECT DISTINCT id_jefatura FROM still WHERE id_jefatura IS NOT NULL) s LEFT JOIN managers m USING (id_jefatura)
),
compared AS (
  SELECT m.audiencia, m.id_destinatario, m.destinatario, s.audiencia IS NOT NULL AS dormant, s.ahora,
         EXISTS (SELECT 1 FROM ledger l WHERE l.audiencia = m.audiencia AND l.correo = s.ahora) AS known
  FROM msgs m LEFT JOIN state s ON s.audiencia = m.audiencia AND s.id IS NOT DISTINCT FROM m.id_destinatario
)
SELECT audiencia, id_destinatario, destinatario,
       CASE WHEN NOT dormant THEN 'estado' WHEN ahora IS DISTINCT FROM destinatario THEN 'direccion' ELSE 'notificado' END AS motivo
FROM compared WHERE NOT dormant OR ahora IS NULL OR known"""

LEDGER_LIVE_COMPACTION = f"""WITH {base._MESSAGES_CTE},
ledger AS (
  SELECT 'usuario' AS audiencia, correo FROM notificados_usuario
  UNION ALL SELECT 'jefatura', correo FROM notificados_jefatura
  UNION ALL SELECT m.audiencia, m.destinatario {base._DELIVERED_MSGS}
)
SELECT DISTINCT audiencia, correo FROM ledger WHERE correo <> ''"""

# Reference SQL by job name.
BY_QUERY = {
    "user_history": USER_HISTORY,
    "notice_followup": NOTICE_FOLLOWUP,
    "run_comparison": RUN_COMPARISON,
    "ledger_live_compaction": LEDGER_LIVE_COMPACTION,
}
