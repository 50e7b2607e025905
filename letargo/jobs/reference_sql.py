"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a query over views named like the input tables (usuarios,
jefaturas, notificados_usuario, notificados_jefatura, entregas). The tests
run them with DuckDB and compare with the Spark jobs. They restate the rules
independently of the Spark code: regular expressions plus ``try_strptime`` for
login parsing, epoch arithmetic for idle days, window functions for
first-row-wins.
"""

# White space of any Unicode kind at either end of a value.
_EDGE = r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$'"

_LOGIN = f"""CASE
      WHEN regexp_full_match(t, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}')
        THEN try_strptime(t, '%d/%m/%Y %H:%M:%S')
      WHEN regexp_full_match(t, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}')
        THEN try_strptime(t, '%d/%m/%Y %H:%M')
      WHEN regexp_full_match(t, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime(t, '%d/%m/%Y')
      WHEN regexp_full_match(t, '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}') THEN try_strptime(t, '%d-%m-%Y')
      WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
        THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(t, '%Y-%m-%d')
    END"""


def _email(col: str) -> str:
    return f"nullif(lower(regexp_replace({col}, {_EDGE}, '', 'g')), '')"


def _days(login: str, as_of: str) -> str:
    return (
        f"coalesce(CAST(floor((epoch(TIMESTAMP '{as_of} 00:00:00') - epoch({login})) / 86400) AS INTEGER), 999)"
    )


def _status(days: str) -> str:
    return f"CASE WHEN {days} >= 120 THEN 'Desactivado' WHEN {days} >= 90 THEN 'Inactivo' ELSE 'Activo' END"


# Users with parsed login, one row per input row.
PARSED_USERS_CTE = f"""parsed AS (
  SELECT *, {_LOGIN} AS login
  FROM (SELECT *, regexp_replace(ultimo_login, {_EDGE}, '', 'g') AS t FROM usuarios)
)"""

# First row per user id with normalised address, idle days and status.
CLASSIFIED_USERS_CTE = f"""{PARSED_USERS_CTE},
firsts AS (
  SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY _ord) = 1
),
classified AS (
  SELECT _ord, id_usuario, nombre, {_email('correo')} AS correo, login, ultimo_login AS texto_login,
         {_days('login', '2026-07-01')} AS dias_inactivo, id_jefatura, area
  FROM firsts
),
statused AS (SELECT *, {_status('dias_inactivo')} AS estado FROM classified)"""

MANAGER_DIMENSION_CTE = f"""mdim AS (
  SELECT id_jefatura, nombre AS nombre_jefatura, {_email('correo')} AS correo_jefatura
  FROM jefaturas WHERE id_jefatura IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_jefatura ORDER BY _ord) = 1
)"""

DORMANT_CTE = f"""{CLASSIFIED_USERS_CTE},
{MANAGER_DIMENSION_CTE},
dormant AS (
  SELECT s._ord, s.id_usuario, s.nombre, s.correo, s.login AS ultimo_login, s.dias_inactivo, s.estado,
         s.id_jefatura, s.area, m.nombre_jefatura, m.correo_jefatura
  FROM statused s LEFT JOIN mdim m ON s.id_jefatura = m.id_jefatura
  WHERE s.estado IN ('Inactivo', 'Desactivado')
)"""

DORMANT_ACCOUNTS = f"WITH {DORMANT_CTE} SELECT * FROM dormant"

PARSE_LOGIN = f"WITH {PARSED_USERS_CTE} SELECT _ord, ultimo_login, login FROM parsed"

IDLE_DAYS = f"WITH {PARSED_USERS_CTE} SELECT _ord, {_days('login', '2026-07-01')} AS dias_inactivo FROM parsed"

CLASSIFY_STATUS = f"""WITH {PARSED_USERS_CTE},
d AS (SELECT _ord, {_days('login', '2026-07-01')} AS dias_inactivo FROM parsed)
SELECT _ord, dias_inactivo, {_status('dias_inactivo')} AS estado FROM d"""

MANAGER_LABEL = """SELECT _ord, id_jefatura,
  CASE WHEN nombre IS NOT NULL AND nombre <> '' THEN nombre
       ELSE 'Jefatura ' || CAST(id_jefatura AS VARCHAR) END AS etiqueta
FROM jefaturas"""

NORMALIZE_EMAIL = f"SELECT _ord, {_email('correo')} AS correo FROM usuarios"

KEEP_FIRST_USERS = """SELECT _ord, id_usuario, nombre, correo, ultimo_login, id_jefatura, area FROM usuarios
QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY _ord) = 1"""

FILTER_CANDIDATES = f"""WITH {CLASSIFIED_USERS_CTE}
SELECT _ord, id_usuario, dias_inactivo, estado FROM statused WHERE estado IN ('Inactivo', 'Desactivado')"""

MANAGER_DIMENSION = f"WITH {MANAGER_DIMENSION_CTE} SELECT * FROM mdim"

ATTACH_MANAGER = f"""WITH {MANAGER_DIMENSION_CTE},
f AS (SELECT * FROM usuarios QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY _ord) = 1)
SELECT f._ord, f.id_jefatura, m.nombre_jefatura, m.correo_jefatura
FROM f LEFT JOIN mdim m ON f.id_jefatura = m.id_jefatura"""

def _escape(x: str) -> str:
    out = x
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&#34;"), ("'", "&#39;")):
        out = f"replace({out}, {_quote(raw)}, '{entity}')"
    return out


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _label(name: str, ident: str) -> str:
    return f"CASE WHEN {name} IS NOT NULL AND {name} <> '' THEN {name} ELSE 'Jefatura ' || CAST({ident} AS VARCHAR) END"


_USER_LEDGER = "(SELECT DISTINCT correo FROM notificados_usuario WHERE correo IS NOT NULL)"
_MANAGER_LEDGER = "(SELECT DISTINCT correo FROM notificados_jefatura WHERE correo IS NOT NULL)"

STATUS_COUNTS = f"WITH {CLASSIFIED_USERS_CTE} SELECT estado, count(*) AS n_usuarios FROM statused GROUP BY estado"

STATUS_BY_MANAGER = f"""WITH {CLASSIFIED_USERS_CTE}
SELECT id_jefatura, estado, count(*) AS n_usuarios FROM statused GROUP BY id_jefatura, estado"""

STATUS_BY_AREA = f"""WITH {CLASSIFIED_USERS_CTE}
SELECT area, estado, count(*) AS n_usuarios FROM statused GROUP BY area, estado"""

IDLE_DAYS_BUCKETS = f"""WITH {CLASSIFIED_USERS_CTE}
SELECT CASE WHEN login IS NULL THEN NULL ELSE CAST(30 * floor(dias_inactivo / 30.0) AS INTEGER) END AS desde,
       count(*) AS n_usuarios
FROM statused GROUP BY 1"""

STATUS_CHANGES_BETWEEN_DATES = f"""WITH {CLASSIFIED_USERS_CTE},
both_dates AS (
  SELECT _ord, id_usuario, {_days('login', '2026-06-01')} AS d0, {_days('login', '2026-07-01')} AS d1 FROM statused
)
SELECT _ord, id_usuario, {_status('d0')} AS estado_antes, {_status('d1')} AS estado_despues, d1 AS dias_despues
FROM both_dates WHERE {_status('d0')} <> {_status('d1')}"""

DUPLICATE_USER_IDS = """SELECT id_usuario, count(*) AS n_filas, min(_ord) AS ord_conservado, list(_ord ORDER BY _ord) AS ords
FROM usuarios GROUP BY id_usuario HAVING count(*) >= 2"""

DUPLICATE_MANAGER_IDS = f"""WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_jefatura ORDER BY _ord) AS rn,
         count(*) OVER (PARTITION BY id_jefatura) AS n
  FROM jefaturas WHERE id_jefatura IS NOT NULL
)
SELECT id_jefatura, n AS n_filas, _ord AS ord_conservado, nombre AS nombre_conservado,
       {_email('correo')} AS correo_conservado
FROM ranked WHERE rn = 1 AND n >= 2"""

UNDELIVERABLE_CANDIDATES = f"""WITH {DORMANT_CTE}
SELECT _ord, id_usuario, nombre, estado, id_jefatura FROM dormant WHERE correo IS NULL"""

SHARED_ADDRESSES = f"""WITH f AS (
  SELECT {_email('correo')} AS correo, id_usuario FROM usuarios
  QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY _ord) = 1
)
SELECT correo, count(*) AS n_usuarios,
       coalesce(list(id_usuario ORDER BY id_usuario) FILTER (WHERE id_usuario IS NOT NULL), []) AS ids
FROM f WHERE correo IS NOT NULL GROUP BY correo HAVING count(*) >= 2"""

ORPHAN_MANAGER_REFS = f"""WITH {DORMANT_CTE},
f AS (SELECT * FROM usuarios QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY _ord) = 1),
dc AS (SELECT id_jefatura, count(*) AS n FROM dormant GROUP BY id_jefatura)
SELECT f.id_jefatura, count(*) AS n_usuarios, coalesce(any_value(dc.n), 0) AS n_candidatos
FROM f LEFT JOIN dc ON dc.id_jefatura = f.id_jefatura
WHERE f.id_jefatura IS NOT NULL
  AND f.id_jefatura NOT IN (SELECT id_jefatura FROM jefaturas WHERE id_jefatura IS NOT NULL)
GROUP BY f.id_jefatura"""

MANAGERS_WITHOUT_CANDIDATES = f"""WITH {DORMANT_CTE}
SELECT * FROM mdim WHERE id_jefatura NOT IN (SELECT id_jefatura FROM dormant WHERE id_jefatura IS NOT NULL)"""

_SUMMARY_CTE = f"""{DORMANT_CTE},
summary AS (
  SELECT d.id_jefatura, count(*) AS n_candidatos, any_value(m.nombre_jefatura) AS nombre_jefatura,
         any_value(m.correo_jefatura) AS correo_jefatura
  FROM dormant d LEFT JOIN mdim m ON d.id_jefatura = m.id_jefatura
  WHERE d.id_jefatura IS NOT NULL GROUP BY d.id_jefatura
)"""

MANAGER_SUMMARY = f"""WITH {_SUMMARY_CTE}
SELECT id_jefatura, n_candidatos, nombre_jefatura, correo_jefatura,
       {_label('nombre_jefatura', 'id_jefatura')} AS etiqueta
FROM summary"""

TOP_MANAGERS_BY_DORMANT = f"""WITH {_SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_candidatos DESC, id_jefatura) AS INTEGER) AS puesto, id_jefatura,
       n_candidatos, {_label('nombre_jefatura', 'id_jefatura')} AS etiqueta
FROM summary ORDER BY n_candidatos DESC, id_jefatura LIMIT 10"""

HOT_MANAGERS_APPROX = """WITH f AS (
  SELECT id_jefatura FROM usuarios QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY _ord) = 1
), c AS (SELECT id_jefatura, count(*) AS n FROM f WHERE id_jefatura IS NOT NULL GROUP BY id_jefatura)
SELECT id_jefatura, n / (SELECT sum(n) FROM c) AS cuota FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.05"""

_ROW_HTML = (
    "'<tr><td>' || " + _escape("coalesce(CAST(id_usuario AS VARCHAR), '')") + " || '</td><td>' || "
    + _escape("coalesce(nombre, '')") + " || '</td><td>' || CAST(dias_inactivo AS VARCHAR) || '</td><td>' || "
    + "estado || '</td></tr>'"
)

DIGEST_ROWS = f"""WITH {DORMANT_CTE}
SELECT id_jefatura, count(*) AS n_miembros, string_agg({_ROW_HTML}, '' ORDER BY _ord) AS filas
FROM dormant WHERE id_jefatura IS NOT NULL GROUP BY id_jefatura"""

DIGEST_MEMBER_OUTCOMES = f"""WITH {DORMANT_CTE}
SELECT id_jefatura, count(*) AS n_candidatos,
       count(*) FILTER (WHERE correo IS NULL) AS n_sin_direccion,
       count(*) FILTER (WHERE correo IN {_USER_LEDGER}) AS n_omitidos,
       count(*) FILTER (WHERE correo IS NOT NULL AND correo NOT IN {_USER_LEDGER}) AS n_en_cola
FROM dormant WHERE id_jefatura IS NOT NULL GROUP BY id_jefatura"""

EXCLUDE_NOTIFIED_USERS = f"""WITH {DORMANT_CTE}
SELECT _ord, id_usuario, correo FROM dormant WHERE correo IS NULL OR correo NOT IN {_USER_LEDGER}"""

EXCLUDE_NOTIFIED_MANAGERS = f"""WITH {_SUMMARY_CTE}
SELECT id_jefatura, correo_jefatura, n_candidatos FROM summary
WHERE correo_jefatura IS NULL OR correo_jefatura NOT IN {_MANAGER_LEDGER}"""

SCAN_LEDGER = "SELECT correo FROM notificados_usuario WHERE correo IS NOT NULL AND correo <> ''"

LEDGER_COMPACTION = """SELECT 'usuario' AS audiencia, correo, count(*) AS n_veces FROM notificados_usuario
WHERE correo IS NOT NULL AND correo <> '' GROUP BY correo
UNION ALL
SELECT 'jefatura', correo, count(*) FROM notificados_jefatura WHERE correo IS NOT NULL AND correo <> '' GROUP BY correo"""

LEDGER_CASE_MISMATCH = f"""WITH {DORMANT_CTE},
v AS (SELECT DISTINCT correo FROM notificados_usuario WHERE correo IS NOT NULL),
a AS (SELECT correo, count(*) AS n FROM dormant WHERE correo IS NOT NULL GROUP BY correo)
SELECT v.correo AS ledger_correo, a.correo, a.n AS n_candidatos
FROM v JOIN a ON {_email('v.correo')} = a.correo
WHERE v.correo NOT IN (SELECT correo FROM a)"""

LEDGER_STALE_ENTRIES = f"""WITH f AS (
  SELECT {_email('correo')} AS correo FROM usuarios
  QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY _ord) = 1
)
SELECT correo, count(*) AS n_veces, {_email('correo')} AS normalizado FROM notificados_usuario
WHERE correo IS NOT NULL AND correo <> '' AND correo NOT IN (SELECT correo FROM f WHERE correo IS NOT NULL)
GROUP BY correo"""

QUARANTINE_USER_ROWS = f"""WITH {PARSED_USERS_CTE},
firsts AS (SELECT min(_ord) AS k FROM usuarios GROUP BY id_usuario),
checks AS (
  SELECT p._ord, p.id_usuario, [
    CASE WHEN p.id_usuario IS NULL THEN 'id_nulo' END,
    CASE WHEN p._ord NOT IN (SELECT k FROM firsts) THEN 'id_repetido' END,
    CASE WHEN p.t IS NULL OR p.t = '' THEN 'login_vacio' END,
    CASE WHEN p.t IS NOT NULL AND p.t <> '' AND p.login IS NULL THEN 'login_invalido' END,
    CASE WHEN p.login > TIMESTAMP '2026-07-01 00:00:00' THEN 'login_futuro' END,
    CASE WHEN {_email('p.correo')} IS NULL THEN 'correo_vacio' END,
    CASE WHEN p.id_jefatura IS NULL THEN 'jefatura_nula' END,
    CASE WHEN p.id_jefatura IS NOT NULL AND p.id_jefatura NOT IN
      (SELECT id_jefatura FROM jefaturas WHERE id_jefatura IS NOT NULL) THEN 'jefatura_desconocida' END
  ] AS m FROM parsed p
)
SELECT _ord, motivo, id_usuario FROM (SELECT _ord, id_usuario, unnest(m) AS motivo FROM checks)
WHERE motivo IS NOT NULL"""

DELIVERY_STATS_BY_RUN = """WITH m AS (
  SELECT run_id, audiencia, id_destinatario, count(*) AS n, bool_or(coalesce(ok, false)) AS entregado
  FROM entregas GROUP BY run_id, audiencia, id_destinatario
)
SELECT run_id, audiencia, sum(n) AS n_recibos, count(*) AS n_mensajes,
       count(*) FILTER (WHERE entregado) AS n_entregados, count(*) FILTER (WHERE NOT entregado) AS n_fallidos
FROM m GROUP BY run_id, audiencia"""

LATEST_RECEIPT_PER_MESSAGE = """SELECT run_id, audiencia, id_destinatario, ok, error, recibido_en, n_recibos FROM (
  SELECT *, count(*) OVER w AS n_recibos,
         row_number() OVER (w ORDER BY recibido_en DESC NULLS LAST,
                            CASE WHEN ok THEN 0 WHEN NOT ok THEN 1 ELSE 2 END, error ASC NULLS FIRST) AS rn
  FROM entregas WINDOW w AS (PARTITION BY run_id, audiencia, id_destinatario)
) WHERE rn = 1"""

REPEAT_DELIVERIES = """SELECT audiencia, id_destinatario, count(DISTINCT run_id) AS n_corridas,
       list(DISTINCT run_id ORDER BY run_id) AS corridas
FROM entregas WHERE ok AND id_destinatario IS NOT NULL AND run_id IS NOT NULL
GROUP BY audiencia, id_destinatario HAVING count(DISTINCT run_id) >= 2"""

DELIVERY_ERROR_KINDS = f"""SELECT run_id,
  CASE WHEN regexp_full_match(substr(regexp_replace(error, {_EDGE}, '', 'g'), 1, 3), '[0-9]{{3}}')
       THEN substr(regexp_replace(error, {_EDGE}, '', 'g'), 1, 3) ELSE 'otro' END AS codigo,
  count(*) AS n_recibos
FROM entregas WHERE ok = false GROUP BY 1, 2"""

# Messages of the standard run: users with an address not in the user ledger,
# and manager groups with an address not in the manager ledger.
_MESSAGES_CTE = f"""{_SUMMARY_CTE},
msgs AS (
  SELECT 'usuario' AS audiencia, id_usuario AS id_destinatario, correo AS destinatario, 0 AS r, _ord AS k
  FROM dormant WHERE correo IS NOT NULL AND correo NOT IN {_USER_LEDGER}
  UNION ALL
  SELECT 'jefatura', id_jefatura, correo_jefatura, 1, id_jefatura
  FROM summary WHERE correo_jefatura IS NOT NULL AND correo_jefatura NOT IN {_MANAGER_LEDGER}
),
delivered AS (
  SELECT DISTINCT audiencia, id_destinatario FROM entregas WHERE run_id = 'run-20260701' AND ok
)"""

DISPATCH_ORDER = f"""WITH {_MESSAGES_CTE}
SELECT audiencia, id_destinatario, row_number() OVER (ORDER BY r, k) AS orden FROM msgs"""

_DELIVERED_MSGS = """FROM msgs m WHERE EXISTS (
  SELECT 1 FROM delivered d WHERE d.audiencia = m.audiencia AND d.id_destinatario IS NOT DISTINCT FROM m.id_destinatario
)"""

RECONCILE_DELIVERY = f"""WITH {_MESSAGES_CTE}
SELECT m.audiencia, m.id_destinatario, m.destinatario,
       sha256('run-20260701|' || m.audiencia || '|' || coalesce(CAST(m.id_destinatario AS VARCHAR), '<null>'))
         AS message_id
{_DELIVERED_MSGS}"""

APPEND_LEDGER = f"""WITH {_MESSAGES_CTE}
SELECT m.audiencia, m.id_destinatario, m.destinatario AS correo
{_DELIVERED_MSGS}"""

RUN_AUDIT = f"""WITH {_SUMMARY_CTE},
rows AS (
  SELECT 'usuario' AS audiencia, id_usuario AS id_destinatario, correo AS destinatario,
         coalesce(correo IN {_USER_LEDGER}, false) AS en_registro FROM dormant
  UNION ALL
  SELECT 'jefatura', id_jefatura, correo_jefatura, coalesce(correo_jefatura IN {_MANAGER_LEDGER}, false)
  FROM summary
),
rec AS (
  SELECT audiencia, id_destinatario, bool_or(coalesce(ok, false)) AS entregado
  FROM entregas WHERE run_id = 'run-20260701' GROUP BY audiencia, id_destinatario
)
SELECT 'run-20260701' AS run_id, r.audiencia, r.id_destinatario, r.destinatario,
  CASE WHEN r.destinatario IS NULL THEN 'undeliverable' WHEN r.en_registro THEN 'skipped'
       WHEN rec.entregado THEN 'sent' WHEN rec.entregado IS NOT NULL THEN 'failed' ELSE 'queued' END AS resultado
FROM rows r LEFT JOIN rec
  ON rec.audiencia = r.audiencia AND rec.id_destinatario IS NOT DISTINCT FROM r.id_destinatario"""

NEXT_RUN_QUEUE = f"""WITH {_MESSAGES_CTE},
sent AS (
  SELECT DISTINCT m.audiencia, m.destinatario FROM msgs m JOIN delivered d
    ON d.audiencia = m.audiencia AND d.id_destinatario IS NOT DISTINCT FROM m.id_destinatario
)
SELECT m.audiencia, m.id_destinatario, m.destinatario FROM msgs m
WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.audiencia = m.audiencia AND s.destinatario = m.destinatario)"""

USER_STREAM_CANDIDATES = f"""WITH {DORMANT_CTE}
SELECT _ord, id_usuario, dias_inactivo, estado, id_jefatura, nombre_jefatura, correo_jefatura FROM dormant"""

RECEIPT_STREAM_WINDOWS = """SELECT run_id, audiencia, date_trunc('hour', recibido_en) AS ventana,
       count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE NOT ok) AS n_fallo,
       count(*) FILTER (WHERE ok IS NULL) AS n_sin_dato
FROM entregas GROUP BY 1, 2, 3"""

DORMANCY_FORECAST = f"""WITH {CLASSIFIED_USERS_CTE},
f AS (
  SELECT _ord, id_usuario, estado, dias_inactivo,
         CASE WHEN dias_inactivo < 90 THEN 'Inactivo' WHEN dias_inactivo < 120 THEN 'Desactivado' END AS proximo_estado,
         CASE WHEN dias_inactivo < 90 THEN 90 - dias_inactivo WHEN dias_inactivo < 120 THEN 120 - dias_inactivo END
           AS dias_para_cambio
  FROM statused
)
SELECT _ord, id_usuario, estado, dias_inactivo, proximo_estado, CAST(dias_para_cambio AS INTEGER) AS dias_para_cambio,
       CAST(DATE '2026-07-01' + dias_para_cambio AS DATE) AS fecha_cambio
FROM f WHERE proximo_estado IS NOT NULL AND dias_para_cambio <= 30"""

BY_QUERY = {
    "dormant_accounts": DORMANT_ACCOUNTS,
    "parse_login": PARSE_LOGIN,
    "idle_days": IDLE_DAYS,
    "classify_status": CLASSIFY_STATUS,
    "manager_label": MANAGER_LABEL,
    "normalize_email": NORMALIZE_EMAIL,
    "keep_first_users": KEEP_FIRST_USERS,
    "filter_candidates": FILTER_CANDIDATES,
    "manager_dimension": MANAGER_DIMENSION,
    "attach_manager": ATTACH_MANAGER,
    "status_counts": STATUS_COUNTS,
    "status_by_manager": STATUS_BY_MANAGER,
    "status_by_area": STATUS_BY_AREA,
    "idle_days_buckets": IDLE_DAYS_BUCKETS,
    "status_changes_between_dates": STATUS_CHANGES_BETWEEN_DATES,
    "duplicate_user_ids": DUPLICATE_USER_IDS,
    "duplicate_manager_ids": DUPLICATE_MANAGER_IDS,
    "undeliverable_candidates": UNDELIVERABLE_CANDIDATES,
    "shared_addresses": SHARED_ADDRESSES,
    "orphan_manager_refs": ORPHAN_MANAGER_REFS,
    "managers_without_candidates": MANAGERS_WITHOUT_CANDIDATES,
    "manager_summary": MANAGER_SUMMARY,
    "top_managers_by_dormant": TOP_MANAGERS_BY_DORMANT,
    "hot_managers_approx": HOT_MANAGERS_APPROX,
    "digest_rows": DIGEST_ROWS,
    "digest_member_outcomes": DIGEST_MEMBER_OUTCOMES,
    "exclude_notified_users": EXCLUDE_NOTIFIED_USERS,
    "exclude_notified_managers": EXCLUDE_NOTIFIED_MANAGERS,
    "scan_ledger": SCAN_LEDGER,
    "ledger_compaction": LEDGER_COMPACTION,
    "ledger_case_mismatch": LEDGER_CASE_MISMATCH,
    "ledger_stale_entries": LEDGER_STALE_ENTRIES,
    "quarantine_user_rows": QUARANTINE_USER_ROWS,
    "delivery_stats_by_run": DELIVERY_STATS_BY_RUN,
    "latest_receipt_per_message": LATEST_RECEIPT_PER_MESSAGE,
    "repeat_deliveries": REPEAT_DELIVERIES,
    "delivery_error_kinds": DELIVERY_ERROR_KINDS,
    "dispatch_order": DISPATCH_ORDER,
    "reconcile_delivery": RECONCILE_DELIVERY,
    "append_ledger": APPEND_LEDGER,
    "delivery_reconciliation": APPEND_LEDGER,
    "receipt_stream_ledger": APPEND_LEDGER,
    "run_audit": RUN_AUDIT,
    "next_run_queue": NEXT_RUN_QUEUE,
    "user_stream_candidates": USER_STREAM_CANDIDATES,
    "receipt_stream_windows": RECEIPT_STREAM_WINDOWS,
    "dormancy_forecast": DORMANCY_FORECAST,
}
