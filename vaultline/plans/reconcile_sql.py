"""Independent SQL statements (DuckDB) for the jobs in ``vaultline.plans.reconcile``."""

from vaultline.plans.sqltext import rtrim_sp


def _pairs(vault_filter: str = "TRUE") -> str:
    return f"""
  src AS (SELECT DISTINCT token, tokengroup, tokentemplate FROM source_tokens WHERE token IS NOT NULL),
  vlt AS (SELECT DISTINCT token, tokengroup, tokentemplate FROM vault_entries
          WHERE token IS NOT NULL AND {vault_filter}),
  sk AS (SELECT token, count(*) AS n, first(tokengroup) AS g, first(tokentemplate) AS t FROM src GROUP BY token),
  vk AS (SELECT token, count(*) AS n, first(tokengroup) AS g, first(tokentemplate) AS t FROM vlt GROUP BY token),
  pairs AS (
    SELECT coalesce(s.token, v.token) AS token, s.n AS sn, s.g AS sg, s.t AS st, v.n AS vn, v.g AS vg, v.t AS vt,
           CASE WHEN v.n IS NULL THEN 'source_only' WHEN s.n IS NULL THEN 'vault_only'
                WHEN s.n > 1 OR v.n > 1 THEN 'duplicate'
                WHEN s.g IS NOT DISTINCT FROM v.g AND s.t IS NOT DISTINCT FROM v.t THEN 'matched'
                ELSE 'mismatched' END AS state
    FROM sk s FULL OUTER JOIN vk v ON s.token = v.token
  )"""


_TOTALS = """
  coalesce(sum(sn), 0)::BIGINT AS source_rows, coalesce(sum(vn), 0)::BIGINT AS vault_rows,
  count(*) FILTER (WHERE state IN ('matched', 'mismatched'))::BIGINT AS common_keys,
  count(*) FILTER (WHERE state = 'mismatched')::BIGINT AS mismatched_rows,
  count(*) FILTER (WHERE vn IS NULL)::BIGINT AS source_only,
  count(*) FILTER (WHERE sn IS NULL)::BIGINT AS vault_only,
  count(*) FILTER (WHERE sn > 1 OR vn > 1)::BIGINT AS duplicate_keys"""

RECONCILE_VAULT = f"""
WITH {_pairs()}
SELECT {_TOTALS},
  (SELECT count(*) FROM source_tokens WHERE token IS NULL)::BIGINT AS source_null_keys,
  (SELECT count(*) FROM vault_entries WHERE token IS NULL)::BIGINT AS vault_null_keys
FROM pairs
"""

RECONCILE_SINGLE_SOURCE = f"""
WITH {_pairs("source = 'CRM'")}
SELECT 'CRM' AS source, {_TOTALS} FROM pairs
"""

COLUMN_MATCH_STATS = f"""
WITH {_pairs()}, c AS (SELECT * FROM pairs WHERE state IN ('matched', 'mismatched'))
SELECT 'token' AS column_name, count(*)::BIGINT AS matched, 0::BIGINT AS unmatched FROM c
UNION ALL
SELECT 'tokengroup', count(*) FILTER (WHERE sg IS NOT DISTINCT FROM vg), count(*) FILTER (WHERE sg IS DISTINCT FROM vg) FROM c
UNION ALL
SELECT 'tokentemplate', count(*) FILTER (WHERE st IS NOT DISTINCT FROM vt), count(*) FILTER (WHERE st IS DISTINCT FROM vt) FROM c
"""

MATCH_STATS_BY_BATCH = f"""
WITH {_pairs()},
  sb AS (SELECT DISTINCT batch_no, token, tokengroup, tokentemplate FROM source_tokens WHERE token IS NOT NULL),
  sbk AS (SELECT batch_no, token, count(*) AS n, first(tokengroup) AS g, first(tokentemplate) AS t
          FROM sb GROUP BY batch_no, token),
  c AS (SELECT s.batch_no, s.g AS sg, s.t AS st, v.g AS vg, v.t AS vt
        FROM sbk s JOIN vk v ON s.token = v.token WHERE s.n = 1 AND v.n = 1),
  per AS (
    SELECT batch_no, 'token' AS column_name, count(*)::BIGINT AS matched, 0::BIGINT AS unmatched FROM c GROUP BY batch_no
    UNION ALL
    SELECT batch_no, 'tokengroup', count(*) FILTER (WHERE sg IS NOT DISTINCT FROM vg),
           count(*) FILTER (WHERE sg IS DISTINCT FROM vg) FROM c GROUP BY batch_no
    UNION ALL
    SELECT batch_no, 'tokentemplate', count(*) FILTER (WHERE st IS NOT DISTINCT FROM vt),
           count(*) FILTER (WHERE st IS DISTINCT FROM vt) FROM c GROUP BY batch_no
  )
SELECT batch_no::INTEGER AS batch_no, column_name, matched, unmatched FROM per
UNION ALL
SELECT NULL::INTEGER, column_name, sum(matched)::BIGINT, sum(unmatched)::BIGINT FROM per GROUP BY column_name
"""

MISMATCHED_ROWS = f"""
WITH {_pairs()}
SELECT token, sg AS source_tokengroup, vg AS vault_tokengroup, st AS source_tokentemplate,
       vt AS vault_tokentemplate,
       list_filter([CASE WHEN sg IS DISTINCT FROM vg THEN 'tokengroup' END,
                    CASE WHEN st IS DISTINCT FROM vt THEN 'tokentemplate' END], lambda x: x IS NOT NULL) AS diff
FROM pairs WHERE state = 'mismatched'
"""

SOURCE_ONLY_TOKENS = """
SELECT DISTINCT token, tokengroup, tokentemplate FROM source_tokens s
WHERE token IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vault_entries v WHERE v.token = s.token)
"""

VAULT_ONLY_TOKENS = """
WITH vonly AS (
  SELECT DISTINCT token, tokengroup, tokentemplate FROM vault_entries v
  WHERE NOT EXISTS (SELECT 1 FROM source_tokens s WHERE s.token = v.token)
), loads AS (
  SELECT token, count(DISTINCT source)::BIGINT AS sources, max(load_date) AS last_load FROM vault_entries GROUP BY token
)
SELECT o.token, o.tokengroup, o.tokentemplate, l.sources, l.last_load FROM vonly o JOIN loads l USING (token)
"""

DUPLICATE_RECONCILE_KEYS = """
WITH src AS (SELECT DISTINCT token, tokengroup, tokentemplate FROM source_tokens WHERE token IS NOT NULL),
     vlt AS (SELECT DISTINCT token, tokengroup, tokentemplate FROM vault_entries WHERE token IS NOT NULL)
SELECT 'source' AS side, token, count(*)::BIGINT AS variants FROM src GROUP BY token HAVING count(*) > 1
UNION ALL
SELECT 'vault', token, count(*)::BIGINT FROM vlt GROUP BY token HAVING count(*) > 1
"""

CHECK_RECONCILE_COLUMNS = """
WITH s AS (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (batch_no, extracted_at) FROM source_tokens)),
     v AS (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (original_value, source, load_date) FROM vault_entries))
SELECT column_name, 'source' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM v)
UNION ALL
SELECT column_name, 'vault' FROM (SELECT * FROM v EXCEPT SELECT * FROM s)
"""

SIDE_BY_SIDE_ROWS = """
WITH src AS (SELECT DISTINCT token, tokengroup, tokentemplate FROM source_tokens WHERE token IS NOT NULL),
     vlt AS (SELECT DISTINCT token, tokengroup, tokentemplate FROM vault_entries WHERE token IS NOT NULL)
SELECT s.token, s.tokengroup AS source_tokengroup, s.tokentemplate AS source_tokentemplate,
       v.tokengroup AS vault_tokengroup, v.tokentemplate AS vault_tokentemplate,
       (s.tokengroup IS NOT DISTINCT FROM v.tokengroup AND s.tokentemplate IS NOT DISTINCT FROM v.tokentemplate) AS same
FROM src s JOIN vlt v ON s.token = v.token
"""

COMMON_TOKEN_ROWS = """
WITH src AS (SELECT DISTINCT token, tokengroup, tokentemplate FROM source_tokens WHERE token IS NOT NULL),
     vlt AS (SELECT DISTINCT token, tokengroup, tokentemplate FROM vault_entries WHERE token IS NOT NULL)
SELECT 'source' AS side, * FROM src WHERE token IN (SELECT token FROM vlt)
UNION ALL
SELECT 'vault', * FROM vlt WHERE token IN (SELECT token FROM src)
"""

RECONCILE_USED_TOKENS = f"""
WITH used AS (
  SELECT national_id_token AS token FROM tokenized_records WHERE national_id_token IS NOT NULL
  UNION SELECT licence_token FROM tokenized_records WHERE licence_token IS NOT NULL
), t AS (
  SELECT token, token IN (SELECT token FROM vault_entries) AS ex,
         token IN (SELECT {rtrim_sp('token')} FROM vault_entries) AS tr
  FROM used
)
SELECT count(*)::BIGINT AS used_tokens, count(*) FILTER (WHERE ex)::BIGINT AS in_vault,
       count(*) FILTER (WHERE NOT ex AND tr)::BIGINT AS in_vault_trimmed,
       count(*) FILTER (WHERE NOT ex AND NOT tr)::BIGINT AS missing
FROM t
"""

PADDED_TOKEN_MATCHES = f"""
WITH s AS (SELECT DISTINCT token FROM source_tokens WHERE token IS NOT NULL
           AND token NOT IN (SELECT token FROM vault_entries)),
     v AS (SELECT DISTINCT token FROM vault_entries)
SELECT s.token, {rtrim_sp('s.token')} AS trimmed, count(*)::BIGINT AS vault_variants
FROM s JOIN v ON {rtrim_sp('v.token')} = {rtrim_sp('s.token')}
GROUP BY ALL
"""

SUSPECT_TOKENS = """
SELECT token, tokengroup, tokentemplate, count(*)::BIGINT AS loads FROM vault_entries
WHERE regexp_matches(token, '[\\x00-\\x1F]| $') GROUP BY ALL
"""

_ATTRIBUTES = ["tokengroup", "tokentemplate", "licence_state", "status", "valid_until", "use_count", "score", "verified"]
_COMPLETE = " AND ".join(f"m.{c} IS NOT NULL" for c in _ATTRIBUTES)

RECONCILE_COLUMN_VALUES = f"""
WITH m AS (SELECT * FROM (SELECT DISTINCT token, {', '.join(_ATTRIBUTES)} FROM master_register WHERE token IS NOT NULL)
           QUALIFY count(*) OVER (PARTITION BY token) = 1),
     v AS (SELECT * FROM (SELECT DISTINCT token, {', '.join(_ATTRIBUTES)} FROM vault_register WHERE token IS NOT NULL)
           QUALIFY count(*) OVER (PARTITION BY token) = 1)
""" + "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count(*) FILTER (WHERE m.{c} IS NOT DISTINCT FROM v.{c}) AS matched,
       count(*) FILTER (WHERE m.{c} IS DISTINCT FROM v.{c}) AS unmatched,
       count(*) FILTER (WHERE {_COMPLETE} AND m.{c} IS NOT DISTINCT FROM v.{c}) AS complete_matched,
       count(*) FILTER (WHERE {_COMPLETE} AND m.{c} IS DISTINCT FROM v.{c}) AS complete_unmatched
FROM m JOIN v USING (token)""" for c in ["token", *_ATTRIBUTES])

_SHARED = "tokengroup, tokentemplate, licence_state, status, valid_until, use_count, score, verified"

ALIGN_VAULT_REGISTER = f"""
WITH m AS (
  SELECT DISTINCT token, {_SHARED} FROM master_register AS r
  WHERE extracted_at = (SELECT max(extracted_at) FROM master_register AS x WHERE x.token = r.token)
), v AS (SELECT DISTINCT token, {_SHARED} FROM vault_register),
mk AS (SELECT token, count(*) AS n FROM m GROUP BY token), vk AS (SELECT token, count(*) AS n FROM v GROUP BY token),
same AS (SELECT token FROM (FROM m INTERSECT FROM v)),
a AS (
  SELECT coalesce(mk.token, vk.token) AS token,
         CASE WHEN mk.n > 1 THEN 'conflict' WHEN vk.n IS NULL THEN 'insert' WHEN mk.n IS NULL THEN 'delete'
              WHEN vk.n > 1 OR NOT EXISTS (FROM same WHERE same.token = mk.token) THEN 'update' END AS action
  FROM mk FULL JOIN vk ON mk.token = vk.token
)
SELECT a.token, action, {_SHARED} FROM a LEFT JOIN m ON a.token = m.token AND action IN ('insert', 'update') WHERE action IS NOT NULL
"""
