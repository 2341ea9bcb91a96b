"""Independent SQL statements (DuckDB) for the jobs in ``vaultline.plans.vault_changes``."""

from vaultline.plans.sqltext import COMPARISON_KEY, mint, rtrim_sp

ROTATE_TOKENS = f"""
WITH idx AS (
  SELECT tokengroup, tokentemplate, {rtrim_sp('token')} AS token, min(original_value) AS v
  FROM vault_entries WHERE original_value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT original_value) = 1
), new AS (
  SELECT tokengroup, token, {mint('tokengroup', 'tokentemplate', 'v', COMPARISON_KEY + '/next')} AS fresh FROM idx
)
SELECT row_id, coalesce(a.fresh, national_id_token) AS national_id_token, coalesce(b.fresh, licence_token) AS licence_token,
       source_system, change_type, changed_at, batch_seq
FROM tokenized_records t
LEFT JOIN (SELECT * FROM new WHERE tokengroup = 'PX10') a ON a.token = t.national_id_token
LEFT JOIN (SELECT * FROM new WHERE tokengroup = 'PX20') b ON b.token = t.licence_token
"""

ERASE_DELETED_IDENTIFIERS = f"""
WITH used AS (
  SELECT 'national_id_token' AS column_name, 'PX10' AS g, 'DIGITS9' AS t, national_id_token AS token, * FROM tokenized_records
  UNION ALL SELECT 'licence_token', 'PX20', 'ALNUM20', licence_token, * FROM tokenized_records
), last AS (
  SELECT column_name, g, t, token, source_system, arg_max(coalesce(change_type, ''), (batch_seq, row_id)) AS change, max(changed_at) AS changed
  FROM used WHERE token IS NOT NULL GROUP BY ALL
), gone AS (
  SELECT column_name, g, t, token, max(changed) AS last_changed FROM last GROUP BY ALL HAVING bool_and(change = 'D')
)
SELECT column_name, token, last_changed,
       (SELECT count(*) FROM vault_entries v WHERE v.tokengroup = g AND v.tokentemplate = t AND {rtrim_sp('v.token')} = gone.token) AS vault_rows,
       EXISTS (SELECT 1 FROM delivery_ledger d WHERE d.column_name = gone.column_name AND d.token = gone.token) AS delivered
FROM gone
"""
