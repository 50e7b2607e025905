"""Reference SQL (DuckDB dialect) of the jobs in ``recipients``."""

from letargo.jobs import reference_sql as base

_ADDRESSES = f"""{base.MANAGER_DIMENSION_CTE},
addresses AS (
  SELECT 'usuario' AS audiencia, id_usuario AS id_destinatario, {base._email('correo')} AS correo
  FROM (SELECT * FROM usuarios QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY _ord) = 1)
  WHERE id_usuario IS NOT NULL
  UNION ALL SELECT 'jefatura', id_jefatura, correo_jefatura FROM mdim
)"""

_STORED = """stored AS (
  SELECT 'usuario' AS audiencia, correo FROM notificados_usuario WHERE correo <> ''
  UNION SELECT 'jefatura', correo FROM notificados_jefatura WHERE correo <> ''
)"""

UNREACHABLE_RECIPIENTS = f"""WITH {_ADDRESSES},
outcomes AS (
  SELECT *, CASE WHEN NOT ok THEN nullif(regexp_extract(regexp_replace(error, {base._EDGE}, '', 'g'), '^5[0-9][0-9]'), '') END AS codigo
  FROM entregas WHERE audiencia IN ('usuario', 'jefatura') AND id_destinatario IS NOT NULL
),
refused AS (
  SELECT audiencia, id_destinatario, count(DISTINCT run_id) AS n_corridas, list(DISTINCT codigo ORDER BY codigo) AS codigos
  FROM outcomes WHERE codigo IS NOT NULL GROUP BY ALL
)
SELECT r.audiencia, r.id_destinatario, a.correo, r.n_corridas, r.codigos
FROM refused r LEFT JOIN addresses a USING (audiencia, id_destinatario)
WHERE NOT EXISTS (FROM outcomes o WHERE o.ok AND o.audiencia = r.audiencia AND o.id_destinatario = r.id_destinatario)"""

LEDGER_REPAIR = f"""WITH {_ADDRESSES}, {_STORED},
reached AS (
  SELECT DISTINCT audiencia, id_destinatario, run_id FROM entregas
  WHERE ok AND id_destinatario IS NOT NULL AND run_id IS NOT NULL AND run_id <> 'run-20260701'
)
SELECT r.audiencia, a.correo, count(DISTINCT id_destinatario) AS n_destinatarios, max(run_id) AS ultima_corrida
FROM reached r JOIN addresses a USING (audiencia, id_destinatario)
WHERE a.correo IS NOT NULL AND NOT EXISTS (FROM stored s WHERE s.audiencia = r.audiencia AND s.correo = a.correo)
GROUP BY ALL"""

FALSE_ALARMS = f"""WITH {base.DORMANT_CTE},
latest AS (SELECT id_usuario, max(login) AS login_reciente FROM parsed GROUP BY id_usuario)
SELECT id_usuario, estado, dias_inactivo, login_reciente,
       correo IS NOT NULL AND correo NOT IN (SELECT correo FROM notificados_usuario WHERE correo IS NOT NULL) AS en_cola
FROM dormant JOIN latest USING (id_usuario)
WHERE {base._days('login_reciente', '2026-07-01')} < 90"""

UNANNOUNCED_DORMANCY = f"""WITH {base.DORMANT_CTE}, {_STORED},
sent AS (
  SELECT audiencia, id_destinatario, CAST(try_strptime(run_id, 'run-%Y%m%d') AS DATE) AS dia
  FROM entregas WHERE ok AND regexp_full_match(run_id, 'run-[0-9]{{8}}')
),
told AS (SELECT audiencia, id_destinatario, max(dia) AS ultimo_aviso FROM sent WHERE dia < DATE '2026-07-01' GROUP BY ALL),
accounts AS (
  SELECT 'usuario' AS audiencia, id_usuario, id_jefatura, ultimo_login, id_usuario AS id_destinatario, correo AS direccion FROM dormant
  UNION ALL SELECT 'jefatura', id_usuario, id_jefatura, ultimo_login, id_jefatura, correo_jefatura FROM dormant
),
judged AS (
  SELECT a.*, t.ultimo_aviso, CAST(ultimo_login + INTERVAL 90 DAY - INTERVAL 1 MICROSECOND AS DATE) + 1 AS inactiva_desde
  FROM accounts a LEFT JOIN told t ON t.audiencia = a.audiencia AND t.id_destinatario IS NOT DISTINCT FROM a.id_destinatario
)
SELECT audiencia, id_usuario, id_jefatura, inactiva_desde, ultimo_aviso FROM judged j
WHERE EXISTS (FROM stored s WHERE s.audiencia = j.audiencia AND s.correo = j.direccion)
  AND (ultimo_aviso IS NULL OR ultimo_aviso < inactiva_desde)"""

BY_QUERY = {
    "unreachable_recipients": UNREACHABLE_RECIPIENTS,
    "ledger_repair": LEDGER_REPAIR,
    "false_alarms": FALSE_ALARMS,
    "unannounced_dormancy": UNANNOUNCED_DORMANCY,
}
