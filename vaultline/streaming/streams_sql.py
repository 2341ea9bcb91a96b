"""Independent SQL statements (DuckDB) for the streaming jobs: a stream must end where one batch run ends."""

from vaultline.plans.export_sql import EXPORT_NEW_MAPPINGS
from vaultline.plans.feeds_sql import TOKENIZE_FEED_FILES
from vaultline.plans.reconcile_sql import _pairs
from vaultline.plans.sqltext import mint, norm_int, norm_str
from vaultline.plans.sqltext import COMPARISON_KEY

EXPORT_NEW_MAPPINGS_STREAM = EXPORT_NEW_MAPPINGS

VAULT_UPSERT_STREAM = f"""
WITH n AS (
  SELECT loaded_at, {norm_int('national_id')} AS nid_n, {norm_str('licence')} AS lic_n FROM person_records
), vals AS (
  SELECT 'PX10' AS tokengroup, 'DIGITS9' AS tokentemplate, nid_n AS original_value, min(loaded_at) AS first_loaded
  FROM n WHERE nid_n IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'PX20', 'ALNUM20', lic_n, min(loaded_at) FROM n WHERE lic_n IS NOT NULL GROUP BY ALL
)
SELECT tokengroup, tokentemplate, original_value,
       {mint('tokengroup', 'tokentemplate', 'original_value', COMPARISON_KEY)} AS token, first_loaded
FROM vals
WHERE NOT EXISTS (
  SELECT 1 FROM vault_entries e WHERE e.tokengroup = vals.tokengroup AND e.tokentemplate = vals.tokentemplate
    AND e.original_value = vals.original_value)
"""

RECONCILE_PENDING_STREAM = f"""
WITH {_pairs()}
SELECT token, state FROM pairs
"""

TOKENIZE_FEED_STREAM = TOKENIZE_FEED_FILES

OVERDUE_PENDING_TOKENS = """
WITH s AS (SELECT token, min(extracted_at) AS at FROM source_tokens WHERE token IS NOT NULL GROUP BY token),
v AS (SELECT token, min(load_date) AS at FROM vault_entries GROUP BY token),
b AS (SELECT coalesce(s.token, v.token) AS token, s.at AS s, v.at AS v, least(s.at, v.at) AS first_seen FROM s FULL JOIN v ON s.token = v.token)
SELECT token, CASE WHEN s = first_seen THEN 'source' ELSE 'vault' END AS side, first_seen, first_seen + INTERVAL 720 HOURS AS due_at
FROM b WHERE first_seen + INTERVAL 720 HOURS < TIMESTAMP '2026-07-01'
  AND (s IS NULL OR v IS NULL OR greatest(s, v) > first_seen + INTERVAL 720 HOURS)
"""
