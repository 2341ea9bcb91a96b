"""SQL statements (DuckDB) for the jobs in ``vaultline.plans.history``."""

from vaultline.plans.sqltext import norm_int, norm_str, rtrim_sp

RESOLVE_TOKENS_AS_OF_CHANGE = f"""
WITH t AS (
  SELECT row_id, 'national_id_token' AS column_name, national_id_token AS token, changed_at, 'PX10' AS g, 'DIGITS9' AS p
  FROM tokenized_records WHERE national_id_token IS NOT NULL
  UNION ALL
  SELECT row_id, 'licence_token', licence_token, changed_at, 'PX20', 'ALNUM20' FROM tokenized_records WHERE licence_token IS NOT NULL
), e AS (
  SELECT tokengroup AS g, tokentemplate AS p, {rtrim_sp('token')} AS token, original_value AS value, min(load_date) AS load_date
  FROM vault_entries WHERE original_value IS NOT NULL GROUP BY ALL
)
SELECT row_id, column_name, t.token, changed_at,
       CASE WHEN count(e.value) FILTER (e.load_date <= changed_at) = 1 THEN min(e.value) FILTER (e.load_date <= changed_at) END AS value,
       min(e.load_date) AS first_load,
       CASE WHEN count(e.value) = 0 THEN 'missing' WHEN count(e.value) FILTER (e.load_date <= changed_at) = 0 THEN 'too_early'
            WHEN count(e.value) FILTER (e.load_date <= changed_at) = 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM t LEFT JOIN e ON t.g = e.g AND t.p = e.p AND t.token = e.token
GROUP BY row_id, column_name, t.token, changed_at
"""

RECORDS_DURING_OUTAGES = f"""
WITH c AS (
  SELECT tokengroup, tokentemplate, sent_at, call_id,
         http_status <> 200 OR reply_body IS NULL OR ltrim(reply_body) NOT LIKE '[%' AS down
  FROM service_calls WHERE direction = 'tokenize' AND http_status <> 401
), s AS (
  SELECT *, down AND NOT coalesce(lag(down) OVER w, false) AS starts FROM c WINDOW w AS (PARTITION BY tokengroup, tokentemplate ORDER BY sent_at, call_id)
), o AS (
  SELECT tokengroup, tokentemplate, sent_at AS outage_start, (
    SELECT min_by(c.sent_at, (c.sent_at, c.call_id)) FROM c WHERE NOT c.down AND c.tokengroup = s.tokengroup
      AND c.tokentemplate = s.tokentemplate AND (c.sent_at, c.call_id) > (s.sent_at, s.call_id)) AS outage_end
  FROM s WHERE starts
), r AS (
  SELECT record_id, 'national_id' AS column_name, loaded_at, 'PX10' AS g, 'DIGITS9' AS p FROM person_records WHERE {norm_int('national_id')} IS NOT NULL
  UNION ALL
  SELECT record_id, 'licence', loaded_at, 'PX20', 'ALNUM20' FROM person_records WHERE {norm_str('licence')} IS NOT NULL
)
SELECT record_id, column_name, loaded_at, outage_start, outage_end FROM r JOIN o ON g = tokengroup AND p = tokentemplate
  AND loaded_at >= outage_start AND (outage_end IS NULL OR loaded_at < outage_end)
"""
