"""Independent SQL statements (DuckDB) for the jobs in ``vaultline.plans.export``."""

from vaultline.plans.person_tokens_sql import _INDEX

_BAD = "'[' || chr(1) || chr(13) || chr(10) || ']'"

_USED = """
  used AS (
    SELECT 'national_id_token' AS column_name, 0 AS ci, 'PX10' AS tokengroup, 'DIGITS9' AS tokentemplate,
           national_id_token AS token, count(*) AS rows, min(batch_seq) AS first_seq,
           min(changed_at) AS first_changed
    FROM tokenized_records WHERE national_id_token IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'licence_token', 1, 'PX20', 'ALNUM20', licence_token, count(*), min(batch_seq), min(changed_at)
    FROM tokenized_records WHERE licence_token IS NOT NULL GROUP BY ALL
  )"""

_PAIRS = f"""
  fresh AS (
    SELECT * FROM used u WHERE NOT EXISTS (
      SELECT 1 FROM delivery_ledger l WHERE l.column_name = u.column_name AND l.token = u.token)
  ),
  pairs AS (
    SELECT f.column_name, f.ci, CASE WHEN i.lo = i.hi THEN i.lo END AS actual_data, f.token AS tokenised_data,
           f.first_seq, f.first_changed, f.rows
    FROM fresh f LEFT JOIN idx i USING (tokengroup, tokentemplate, token)
  ),
  accepted AS (
    SELECT * FROM pairs
    WHERE actual_data IS NOT NULL AND NOT regexp_matches(actual_data, {_BAD})
      AND NOT regexp_matches(tokenised_data, {_BAD})
  )"""

EXPORT_NEW_MAPPINGS = f"""
WITH {_INDEX}, {_USED}, {_PAIRS}
SELECT column_name, actual_data, tokenised_data FROM accepted
"""

EXPORT_NEW_MAPPINGS_SINCE_LAST_RUN = EXPORT_NEW_MAPPINGS.replace(
    "FROM tokenized_records WHERE",
    "FROM tokenized_records WHERE changed_at BETWEEN TIMESTAMP '2026-01-01 00:00:00' "
    "AND TIMESTAMP '2026-07-01 00:00:00' AND",
)

STACK_TOKEN_PAIRS = f"""
WITH {_INDEX}, {_USED}
SELECT u.column_name, u.token, CASE WHEN i.lo = i.hi THEN i.lo END AS value, u.rows::BIGINT AS rows
FROM used u LEFT JOIN idx i USING (tokengroup, tokentemplate, token)
"""

NEW_SINCE_LEDGER = f"""
WITH {_USED}
SELECT column_name, token, rows::BIGINT AS rows FROM used u WHERE NOT EXISTS (
  SELECT 1 FROM delivery_ledger l WHERE l.column_name = u.column_name AND l.token = u.token)
"""

UNWRITABLE_PAIRS = f"""
WITH {_INDEX}, {_USED}, p AS (
  SELECT u.column_name, u.token, CASE WHEN i.lo = i.hi THEN i.lo END AS value, u.rows
  FROM used u LEFT JOIN idx i USING (tokengroup, tokentemplate, token)
), r AS (
  SELECT *, CASE WHEN regexp_matches(token, {_BAD}) THEN 'token'
                 WHEN coalesce(regexp_matches(value, {_BAD}), false) THEN 'value' END AS reason FROM p
)
SELECT column_name, token, value, reason, rows::BIGINT AS rows FROM r WHERE reason IS NOT NULL
"""

INTERLEAVE_EXPORT_PAIRS = f"""
WITH {_INDEX}, {_USED}, {_PAIRS}, o AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY first_seq) - 1 AS ordinal FROM accepted
)
SELECT (row_number() OVER (ORDER BY ordinal, ci) - 1)::BIGINT AS position, ordinal::BIGINT AS ordinal,
       column_name, actual_data, tokenised_data
FROM o
"""

FIRST_ROW_PER_TOKEN_PAIR = """
SELECT row_id, national_id_token, licence_token, source_system, change_type, changed_at, batch_seq, rows_in_group
FROM (
  SELECT *, row_number() OVER (PARTITION BY national_id_token, licence_token ORDER BY batch_seq) AS rn,
         count(*) OVER (PARTITION BY national_id_token, licence_token)::BIGINT AS rows_in_group
  FROM tokenized_records
) WHERE rn = 1
"""

PAGE_TOKENIZED_RECORDS = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY batch_seq) - 1)::BIGINT AS position, row_id, national_id_token,
         licence_token, changed_at, batch_seq
  FROM tokenized_records
) WHERE position >= 0 AND position < 100000
"""

REPEATED_DELIVERIES = """
SELECT l.column_name, l.token, count(*)::BIGINT AS deliveries, count(DISTINCT l.run_id)::BIGINT AS runs,
       min(r.run_ts) AS first_run_ts, max(r.run_ts) AS last_run_ts
FROM delivery_ledger l LEFT JOIN export_runs r USING (run_id)
GROUP BY ALL HAVING count(*) > 1
"""

LAST_EXPORT_RUN = """
SELECT arg_max(run_id, (run_ts, run_id)) AS run_id, max(run_ts) AS run_ts,
       arg_max(records, (run_ts, run_id)) AS records, arg_max(file_name, (run_ts, run_id)) AS file_name,
       count(*)::BIGINT AS runs, max(run_id) + 1 AS next_run_id
FROM export_runs
"""

CHANGED_SINCE_LAST_RUN = """
SELECT * FROM tokenized_records
WHERE changed_at >= (SELECT max(run_ts) FROM export_runs) AND changed_at <= TIMESTAMP '2026-07-01 00:00:00'
"""

EXPORT_STAGE_COUNTS = f"""
WITH {_INDEX}, {_USED}, c AS (
  SELECT u.column_name,
         CASE WHEN EXISTS (SELECT 1 FROM delivery_ledger l WHERE l.column_name = u.column_name AND l.token = u.token)
                THEN 'already_delivered'
              WHEN NOT (i.lo = i.hi) OR i.lo IS NULL THEN 'unresolved'
              WHEN regexp_matches(u.token, {_BAD}) OR regexp_matches(i.lo, {_BAD}) THEN 'rejected'
              ELSE 'written' END AS stage
  FROM used u LEFT JOIN idx i USING (tokengroup, tokentemplate, token)
), s AS (
  SELECT column_name, count(*) AS distinct_tokens, count(*) FILTER (WHERE stage = 'already_delivered') AS ad,
         count(*) FILTER (WHERE stage = 'unresolved') AS un, count(*) FILTER (WHERE stage = 'rejected') AS rj,
         count(*) FILTER (WHERE stage = 'written') AS wr
  FROM c GROUP BY column_name
), t AS (
  SELECT 'national_id_token' AS column_name, count(*) AS rows_read, count(national_id_token) AS non_null FROM tokenized_records
  UNION ALL SELECT 'licence_token', count(*), count(licence_token) FROM tokenized_records
)
SELECT t.column_name, t.rows_read::BIGINT AS rows_read, t.non_null::BIGINT AS non_null,
       coalesce(s.distinct_tokens, 0)::BIGINT AS distinct_tokens, coalesce(s.ad, 0)::BIGINT AS already_delivered,
       coalesce(s.un, 0)::BIGINT AS unresolved, coalesce(s.rj, 0)::BIGINT AS rejected,
       coalesce(s.wr, 0)::BIGINT AS written
FROM t LEFT JOIN s USING (column_name)
"""

LEDGER_SYMMETRIC_DIFFERENCE = """
WITH cur AS (
  SELECT DISTINCT 'national_id_token' AS column_name, national_id_token AS token FROM tokenized_records
  WHERE national_id_token IS NOT NULL
  UNION SELECT DISTINCT 'licence_token', licence_token FROM tokenized_records WHERE licence_token IS NOT NULL
), led AS (SELECT DISTINCT column_name, token FROM delivery_ledger)
SELECT column_name, token, 'current' AS side FROM (SELECT * FROM cur EXCEPT SELECT * FROM led)
UNION ALL
SELECT column_name, token, 'ledger' FROM (SELECT * FROM led EXCEPT SELECT * FROM cur)
"""

UNDELIVERED_TOKEN_BACKLOG = f"""
WITH {_INDEX}, {_USED}, fresh AS (
  SELECT * FROM used u WHERE NOT EXISTS (
    SELECT 1 FROM delivery_ledger l WHERE l.column_name = u.column_name AND l.token = u.token)
), r AS (
  SELECT f.* FROM fresh f JOIN idx i USING (tokengroup, tokentemplate, token) WHERE i.lo = i.hi
)
SELECT column_name, CAST(date_trunc('month', first_changed) AS DATE) AS month, count(*)::BIGINT AS tokens,
       sum(rows)::BIGINT AS rows
FROM r GROUP BY ALL
"""

LEDGER_FIRST_DELIVERY = """
WITH g AS (
  SELECT column_name, token, arg_min(run_id, (delivered_at, run_id)) AS first_run_id,
         min(delivered_at) AS first_delivered, count(*)::BIGINT AS deliveries
  FROM delivery_ledger GROUP BY ALL
)
SELECT column_name, token, first_run_id, first_delivered, deliveries,
       first_run_id IN (SELECT run_id FROM export_runs) AS known_run
FROM g
"""

EXPORT_MANIFEST = f"""
WITH {_INDEX}, {_USED}, {_PAIRS}
SELECT 'mapping_20260701.tkn' AS filename, count(*)::BIGINT AS records FROM accepted
"""

EXPORT_RUN_AUDIT = """
WITH l AS (
  SELECT run_id, count(*) AS ledger_rows, count(DISTINCT (column_name, token)) AS ledger_tokens
  FROM delivery_ledger GROUP BY run_id
)
SELECT coalesce(r.run_id, l.run_id) AS run_id, r.run_ts, r.records, coalesce(l.ledger_rows, 0)::BIGINT AS ledger_rows,
       coalesce(l.ledger_tokens, 0)::BIGINT AS ledger_tokens,
       CASE WHEN r.run_ts IS NULL THEN 'orphan' WHEN r.records IS NULL THEN 'crashed'
            WHEN l.ledger_rows IS NULL THEN 'no_ledger' WHEN r.records <> l.ledger_rows THEN 'mismatch'
            ELSE 'ok' END AS status
FROM export_runs r FULL OUTER JOIN l ON r.run_id = l.run_id
"""

EXPORT_REPLAY = f"""
WITH {_INDEX}, last AS (
  SELECT arg_max(run_id, (run_ts, run_id)) AS run_id FROM export_runs
), l AS (
  SELECT DISTINCT column_name, CASE column_name WHEN 'national_id_token' THEN 'PX10' ELSE 'PX20' END AS tokengroup,
         CASE column_name WHEN 'national_id_token' THEN 'DIGITS9' ELSE 'ALNUM20' END AS tokentemplate, token
  FROM delivery_ledger WHERE run_id = (SELECT run_id FROM last)
    AND column_name IN ('national_id_token', 'licence_token')
)
SELECT l.column_name, CASE WHEN i.lo = i.hi THEN i.lo END AS actual_data, l.token AS tokenised_data
FROM l LEFT JOIN idx i USING (tokengroup, tokentemplate, token)
"""
