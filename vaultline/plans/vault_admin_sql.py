"""Independent SQL statements (DuckDB) for the jobs in ``vaultline.plans.vault_admin``."""

VAULT_LOAD_DAILY = """
WITH k AS (SELECT *, rtrim(token, ' ') AS tk FROM vault_entries),
  f AS (SELECT tokengroup, tokentemplate, tk, min(load_date) AS first_load FROM k GROUP BY ALL),
  j AS (SELECT k.*, f.first_load FROM k JOIN f USING (tokengroup, tokentemplate, tk)),
  per AS (
    SELECT CAST(load_date AS DATE) AS day, source, count(*) AS rows,
           count(DISTINCT CASE WHEN load_date = first_load THEN (tokengroup, tokentemplate, tk) END) AS new_tokens,
           count(*) FILTER (WHERE load_date > first_load) AS reloads
    FROM j GROUP BY ALL
  ),
  dr AS (SELECT CAST(load_date AS DATE) AS day, source, count(*) AS d FROM (SELECT DISTINCT * FROM vault_entries) GROUP BY ALL)
SELECT day, source, rows::BIGINT AS rows, new_tokens::BIGINT AS new_tokens, reloads::BIGINT AS reloads,
       (rows - d)::BIGINT AS exact_repeats
FROM per JOIN dr USING (day, source)
"""

VAULT_COMPACTION = """
SELECT tokengroup, tokentemplate, rtrim(token, ' ') AS token,
       CASE WHEN min(original_value) = max(original_value) THEN min(original_value) END AS original_value,
       coalesce(min(original_value) <> max(original_value), false) AS conflict,
       min(load_date) AS first_load, max(load_date) AS last_load,
       list_sort(list_distinct(list(source))) AS sources, count(*)::BIGINT AS loads
FROM vault_entries GROUP BY tokengroup, tokentemplate, rtrim(token, ' ')
"""

VAULT_TOKEN_REUSE = """
WITH per AS (
  SELECT rtrim(token, ' ') AS token, tokengroup, tokentemplate, count(*) AS loads FROM vault_entries GROUP BY ALL
)
SELECT token, count(*)::BIGINT AS policies, list_sort(list(concat_ws('/', tokengroup, tokentemplate))) AS policy_list,
       sum(loads)::BIGINT AS loads
FROM per GROUP BY token HAVING count(*) > 1
"""
