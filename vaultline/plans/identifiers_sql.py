"""Independent SQL statements (DuckDB) for the jobs in ``vaultline.plans.identifiers``.

The approximate-distinct and record-linkage jobs have no exact SQL statement here; their
tests check a stated error bound and a union-find over the same links instead.
"""

from vaultline.plans.person_tokens_sql import _NORMALIZED

_VALUES = f"""
  {_NORMALIZED.strip()},
  v AS (
    SELECT 'national_id' AS column_name, national_id AS raw, nid_n AS value FROM normalized WHERE nid_n IS NOT NULL
    UNION ALL
    SELECT 'licence', licence, lic_n FROM normalized WHERE lic_n IS NOT NULL
  )"""

PLACEHOLDER_IDENTIFIERS = f"""
WITH {_VALUES},
  c AS (SELECT column_name, value, count(*) AS records FROM v GROUP BY ALL),
  r AS (SELECT *, rank() OVER (PARTITION BY column_name ORDER BY records DESC) AS rnk FROM c)
SELECT column_name, value, records::BIGINT AS records, records / (SELECT count(*) FROM person_records) AS share,
       rnk::INTEGER AS rank
FROM r WHERE rnk <= 10
"""

IDENTIFIER_SPELLING_VARIANTS = f"""
WITH {_VALUES},
  raws AS (SELECT column_name, raw, value, count(*) AS records FROM v GROUP BY ALL),
  shared AS (SELECT column_name, value FROM raws GROUP BY ALL HAVING count(*) >= 2)
SELECT r.column_name, r.value AS normalized, r.raw, r.records::BIGINT AS records
FROM raws r JOIN shared s USING (column_name, value)
"""

APPROX_FREQUENT_IDENTIFIERS = f"""
WITH {_VALUES}
SELECT column_name, value, count(*)::BIGINT AS count_estimate FROM v GROUP BY ALL
HAVING count(*) >= 0.01 * (SELECT count(*) FROM person_records)
"""

LATE_PERSON_RECORDS = """
SELECT source_system, CAST(date_trunc('month', updated_at) AS DATE) AS month, count(*)::BIGINT AS late_records,
       max((epoch_us(loaded_at) - epoch_us(updated_at)) // 3600000000)::BIGINT AS max_lag_hours
FROM person_records
WHERE epoch_us(loaded_at) - epoch_us(updated_at) > 30 * 24 * 3600 * 1000000::BIGINT
GROUP BY ALL
"""

IDENTIFIER_FORMAT_CHECK = f"""
WITH {_NORMALIZED}, v AS (
  SELECT source_system, 'national_id' AS column_name, nid_n AS value FROM normalized WHERE nid_n IS NOT NULL
  UNION ALL
  SELECT source_system, 'licence', lic_n FROM normalized WHERE lic_n IS NOT NULL
)
SELECT source_system, column_name, value, count(*)::BIGINT AS records FROM v
WHERE NOT (CASE WHEN column_name = 'national_id' THEN regexp_full_match(value, '[0-9]{{9}}')
                ELSE regexp_full_match(value, '[A-Za-z][0-9]{{6,12}} *') END)
GROUP BY ALL
"""
