"""Independent SQL statements (DuckDB) for the jobs in ``vaultline.plans.person_tokens``.

Tables are visible as views under their own names.  Minted tokens use the development key,
as the jobs do when no key is configured.
"""

from vaultline.plans.sqltext import mint, norm_int, norm_str, rtrim_sp
from vaultline.plans.sqltext import COMPARISON_KEY

_NORMALIZED = f"""
  normalized AS (
    SELECT *, {norm_int('national_id')} AS nid_n, {norm_str('licence')} AS lic_n FROM person_records
  )"""

_KNOWN = f"""
  known AS (
    SELECT tokengroup, tokentemplate, original_value, min({rtrim_sp('token')}) AS token
    FROM vault_entries WHERE original_value IS NOT NULL GROUP BY ALL
  )"""

_VALUES = """
  vals AS (
    SELECT 'PX10' AS tokengroup, 'DIGITS9' AS tokentemplate, nid_n AS original_value, count(*) AS record_count
    FROM normalized WHERE nid_n IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'PX20', 'ALNUM20', lic_n, count(*) FROM normalized WHERE lic_n IS NOT NULL GROUP BY ALL
  )"""

_LOOKUP = f"""
  lookup AS (
    SELECT v.tokengroup, v.tokentemplate, v.original_value,
           coalesce(k.token, {mint('v.tokengroup', 'v.tokentemplate', 'v.original_value', COMPARISON_KEY)}) AS token
    FROM vals v LEFT JOIN known k USING (tokengroup, tokentemplate, original_value)
  )"""

TOKENIZE_PERSON_RECORDS = f"""
WITH {_NORMALIZED}, {_KNOWN}, {_VALUES}, {_LOOKUP}
SELECT n.record_id, n.source_system, a.token AS national_id, b.token AS licence, n.licence_state,
       n.first_name, n.last_name, n.birth_date, n.email, n.segment, n.note, n.updated_at, n.loaded_at
FROM normalized n
LEFT JOIN lookup a ON a.tokengroup = 'PX10' AND a.tokentemplate = 'DIGITS9' AND a.original_value = n.nid_n
LEFT JOIN lookup b ON b.tokengroup = 'PX20' AND b.tokentemplate = 'ALNUM20' AND b.original_value = n.lic_n
"""

TOKENIZE_PERSON_RECORDS_INCREMENTAL = f"""
WITH normalized AS (
    SELECT *, {norm_int('national_id')} AS nid_n, {norm_str('licence')} AS lic_n FROM person_records
    WHERE loaded_at > TIMESTAMP '2025-07-01 00:00:00'
  ), {_KNOWN}, {_VALUES}, {_LOOKUP}
SELECT n.record_id, n.loaded_at, a.token AS national_id, b.token AS licence
FROM normalized n
LEFT JOIN lookup a ON a.tokengroup = 'PX10' AND a.tokentemplate = 'DIGITS9' AND a.original_value = n.nid_n
LEFT JOIN lookup b ON b.tokengroup = 'PX20' AND b.tokentemplate = 'ALNUM20' AND b.original_value = n.lic_n
"""

NORMALIZE_IDENTIFIERS = f"""
SELECT record_id, {norm_int('national_id')} AS national_id_norm, {norm_str('licence')} AS licence_norm
FROM person_records
"""

DISTINCT_VALUES_TO_RESOLVE = f"""
WITH {_NORMALIZED}
SELECT 'PX10' AS tokengroup, 'DIGITS9' AS tokentemplate, nid_n AS value,
       count(*)::BIGINT AS records, count(DISTINCT national_id)::BIGINT AS spellings
FROM normalized WHERE nid_n IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'PX20', 'ALNUM20', lic_n, count(*)::BIGINT, count(DISTINCT licence)::BIGINT
FROM normalized WHERE lic_n IS NOT NULL GROUP BY ALL
"""

VAULT_UPSERT = f"""
WITH {_NORMALIZED}, {_VALUES}
SELECT tokengroup, tokentemplate, original_value,
       {mint('tokengroup', 'tokentemplate', 'original_value', COMPARISON_KEY)} AS token,
       record_count::BIGINT AS record_count
FROM vals
WHERE NOT EXISTS (
  SELECT 1 FROM vault_entries e
  WHERE e.tokengroup = vals.tokengroup AND e.tokentemplate = vals.tokentemplate
    AND e.original_value = vals.original_value)
"""

_INDEX = f"""
  idx AS (
    SELECT tokengroup, tokentemplate, {rtrim_sp('token')} AS token, count(original_value) AS nn,
           min(original_value) AS lo, max(original_value) AS hi
    FROM vault_entries GROUP BY ALL
  )"""

_USED = """
  used AS (
    SELECT 'national_id_token' AS column_name, 'PX10' AS tokengroup, 'DIGITS9' AS tokentemplate,
           national_id_token AS token, count(*) AS rows, min(changed_at) AS first_changed,
           max(changed_at) AS last_changed
    FROM tokenized_records WHERE national_id_token IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'licence_token', 'PX20', 'ALNUM20', licence_token, count(*), min(changed_at), max(changed_at)
    FROM tokenized_records WHERE licence_token IS NOT NULL GROUP BY ALL
  )"""

_RESOLVED = """
  resolved AS (
    SELECT u.*, CASE WHEN i.lo = i.hi THEN i.lo END AS value,
           CASE WHEN i.token IS NULL THEN 'missing' WHEN i.nn = 0 THEN 'null_value'
                WHEN i.lo = i.hi THEN 'ok' ELSE 'ambiguous' END AS status
    FROM used u LEFT JOIN idx i USING (tokengroup, tokentemplate, token)
  )"""

VAULT_RESOLVE = f"""
WITH {_INDEX}, {_USED}, {_RESOLVED}
SELECT column_name, token, value, status FROM resolved
"""

DETOKENIZE_RECORDS = f"""
WITH {_INDEX}
SELECT r.row_id, r.national_id_token, r.licence_token,
       CASE WHEN a.lo = a.hi THEN a.lo END AS national_id_detoken,
       CASE WHEN b.lo = b.hi THEN b.lo END AS licence_detoken
FROM tokenized_records r
LEFT JOIN idx a ON a.tokengroup = 'PX10' AND a.tokentemplate = 'DIGITS9' AND a.token = r.national_id_token
LEFT JOIN idx b ON b.tokengroup = 'PX20' AND b.tokentemplate = 'ALNUM20' AND b.token = r.licence_token
"""

NULL_PARITY = f"""
WITH {_INDEX}, d AS (
  SELECT r.national_id_token, r.licence_token,
         CASE WHEN a.lo = a.hi THEN a.lo END AS nv, CASE WHEN b.lo = b.hi THEN b.lo END AS lv
  FROM tokenized_records r
  LEFT JOIN idx a ON a.tokengroup = 'PX10' AND a.tokentemplate = 'DIGITS9' AND a.token = r.national_id_token
  LEFT JOIN idx b ON b.tokengroup = 'PX20' AND b.tokentemplate = 'ALNUM20' AND b.token = r.licence_token
)
SELECT 'national_id_token' AS column_name, count(national_id_token)::BIGINT AS tokens, count(nv)::BIGINT AS "values",
       count(national_id_token) = count(nv) AS agree FROM d
UNION ALL
SELECT 'licence_token', count(licence_token)::BIGINT, count(lv)::BIGINT, count(licence_token) = count(lv) FROM d
"""

VAULT_INTEGRITY = f"""
WITH v AS (
  SELECT DISTINCT tokengroup, tokentemplate, {rtrim_sp('token')} AS token, original_value
  FROM vault_entries WHERE original_value IS NOT NULL
)
SELECT 'token_values' AS kind, tokengroup, tokentemplate, token AS subject, count(*)::BIGINT AS n
FROM v GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'value_tokens', tokengroup, tokentemplate, original_value, count(*)::BIGINT
FROM v GROUP BY ALL HAVING count(*) > 1
"""

VAULT_COVERAGE = f"""
WITH ok AS (
  SELECT DISTINCT tokengroup, tokentemplate, {rtrim_sp('token')} AS token
  FROM vault_entries WHERE original_value IS NOT NULL
), used AS (
  SELECT 'national_id_token' AS column_name, 'PX10' AS tokengroup, 'DIGITS9' AS tokentemplate,
         source_system, national_id_token AS token, count(*) AS rows
  FROM tokenized_records WHERE national_id_token IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'licence_token', 'PX20', 'ALNUM20', source_system, licence_token, count(*)
  FROM tokenized_records WHERE licence_token IS NOT NULL GROUP BY ALL
)
SELECT column_name, source_system, sum(rows)::BIGINT AS rows, count(*)::BIGINT AS distinct_tokens,
       count(ok.token)::BIGINT AS resolved_tokens,
       sum(CASE WHEN ok.token IS NOT NULL THEN rows ELSE 0 END)::BIGINT AS resolved_rows,
       count(ok.token) / count(*) AS coverage
FROM used LEFT JOIN ok USING (tokengroup, tokentemplate, token)
GROUP BY column_name, source_system
"""

UNRESOLVABLE_TOKENS = f"""
WITH {_INDEX}, {_USED}, {_RESOLVED}
SELECT column_name, token, rows::BIGINT AS rows, first_changed, last_changed
FROM resolved WHERE status IN ('missing', 'null_value')
"""

TOKENIZE_ROUNDTRIP_CHECK = f"""
WITH {_NORMALIZED}, {_VALUES}, pairs AS (
  SELECT DISTINCT tokengroup, tokentemplate, original_value, {rtrim_sp('token')} AS token
  FROM vault_entries WHERE original_value IS NOT NULL
), fwd AS (
  SELECT v.tokengroup, v.tokentemplate, v.original_value, p.token
  FROM vals v JOIN pairs p USING (tokengroup, tokentemplate, original_value)
), agg AS (
  SELECT f.tokengroup, f.tokentemplate, f.original_value AS value,
         count(DISTINCT f.token) AS tokens_found, count(DISTINCT b.original_value) AS values_back
  FROM fwd f JOIN pairs b ON b.tokengroup = f.tokengroup AND b.tokentemplate = f.tokentemplate
                          AND b.token = f.token
  GROUP BY ALL
)
SELECT tokengroup, tokentemplate, value, tokens_found::BIGINT AS tokens_found, values_back::BIGINT AS values_back
FROM agg WHERE tokens_found <> 1 OR values_back <> 1
"""

CLEAR_VALUE_LEAK_CHECK = f"""
WITH clear AS (
  SELECT DISTINCT {rtrim_sp('original_value')} AS k FROM vault_entries WHERE original_value IS NOT NULL
), used AS (
  SELECT 'national_id_token' AS column_name, national_id_token AS value, count(*) AS rows
  FROM tokenized_records WHERE national_id_token IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'licence_token', licence_token, count(*) FROM tokenized_records WHERE licence_token IS NOT NULL GROUP BY ALL
), tagged AS (
  SELECT column_name, value, rows,
         CASE WHEN {rtrim_sp('value')} IN (SELECT k FROM clear) THEN 'vault_value'
              WHEN regexp_full_match(replace(value, '-', ''), '[0-9]{{9}}') THEN 'digits' END AS reason
  FROM used
)
SELECT column_name, value, rows::BIGINT AS rows, reason FROM tagged WHERE reason IS NOT NULL
"""

BATCH_RESOLUTION_REQUESTS = f"""
WITH {_NORMALIZED}, {_VALUES}, n AS (
  SELECT *, (row_number() OVER (PARTITION BY tokengroup, tokentemplate ORDER BY original_value) - 1) // 1000 AS request_no
  FROM vals
)
SELECT tokengroup, tokentemplate, request_no::INTEGER AS request_no, count(*)::INTEGER AS n_values,
       to_json(list({{'data': original_value, 'tokengroup': tokengroup, 'tokentemplate': tokentemplate}}
                    ORDER BY original_value))::VARCHAR AS request_body
FROM n GROUP BY ALL
"""
