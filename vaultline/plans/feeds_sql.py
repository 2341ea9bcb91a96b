"""Independent SQL statements (DuckDB) for the jobs in ``vaultline.plans.feeds``.

DuckDB has no Windows-1252 decoder, so the statements decode byte by byte through a
256-row code table: bytes 0x80-0x9F take the Windows-1252 characters (derived from
Python's codec, undefined bytes keeping their own code point) and all others map to the
code point of the same number.
"""

from vaultline.plans.sqltext import norm_int, norm_str, strip

_C1 = ", ".join(str(ord(bytes([b]).decode("cp1252", errors="ignore") or chr(b))) for b in range(0x80, 0xA0))

_LINES = f"""
  dl AS (
    SELECT file_name, line_no, arg_max(raw, (received_at, raw)) AS raw FROM feed_lines GROUP BY ALL
  ),
  lv AS (
    SELECT *, try(decode(raw)) IS NOT NULL AS valid FROM dl
  ),
  enc AS (
    SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_utf8_lines,
           count(*) FILTER (WHERE NOT valid OR octet_length(raw) <> length(CASE WHEN valid THEN decode(raw) END))
             AS non_ascii_lines
    FROM lv GROUP BY file_name
  ),
  enc2 AS (
    SELECT *, CASE WHEN non_ascii_lines = 0 THEN 'ascii' WHEN valid_utf8_lines = lines THEN 'utf-8'
                   ELSE 'cp1252' END AS encoding
    FROM enc
  ),
  cp AS (
    SELECT i AS b, CASE WHEN i BETWEEN 128 AND 159 THEN chr([{_C1}][i - 127]::INTEGER) ELSE chr(i::INTEGER) END AS ch
    FROM range(256) t(i)
  ),
  cpl AS (
    SELECT d.file_name, d.line_no, string_agg(cp.ch, '' ORDER BY k) AS text
    FROM (SELECT l.file_name, l.line_no, k, ('0x' || substr(hex(l.raw), 2 * k + 1, 2))::INTEGER AS b
          FROM dl l JOIN enc2 e USING (file_name), range(octet_length(l.raw)) t(k)
          WHERE e.encoding = 'cp1252') d
    JOIN cp USING (b) GROUP BY ALL
  ),
  decoded AS (
    SELECT l.file_name, l.line_no, e.encoding, l.raw,
           CASE WHEN e.encoding = 'cp1252' THEN coalesce(c.text, '') ELSE decode(l.raw) END AS text
    FROM dl l JOIN enc2 e USING (file_name) LEFT JOIN cpl c USING (file_name, line_no)
  ),
  parsed AS (
    SELECT d.*, regexp_extract(d.file_name, '^(.*)_[0-9]{{8}}_', 1) AS feed_name,
           list_transform(string_split(d.text, s.delimiter), lambda x: nullif(x, '')) AS fields
    FROM decoded d LEFT JOIN feed_specs s ON s.feed_name = regexp_extract(d.file_name, '^(.*)_[0-9]{{8}}_', 1)
  ),
  counted AS (SELECT *, len(fields) AS field_count FROM parsed),
  widths AS (
    SELECT feed_name, arg_max(field_count, (n, field_count)) AS width
    FROM (SELECT feed_name, field_count, count(*) AS n FROM counted GROUP BY ALL) GROUP BY feed_name
  ),
  pw AS (
    SELECT c.*, w.width,
           CASE WHEN c.field_count < w.width THEN 'short' WHEN c.field_count > w.width THEN 'long'
                WHEN contains(c.text, chr(1)) THEN 'separator'
                WHEN contains(c.text, chr(13)) OR contains(c.text, chr(10)) THEN 'line_break' END AS reason
    FROM counted c LEFT JOIN widths w USING (feed_name)
  ),
  slots0 AS (
    SELECT feed_name, unnest(range(len(col_position))) AS slot, unnest(col_position) AS position FROM feed_specs
  ),
  slots AS (
    SELECT s0.feed_name, s0.slot, s0.position, f.tokengroup[s0.slot + 1] AS tokengroup,
           f.tokentemplate[s0.slot + 1] AS tokentemplate, f.dtype[s0.slot + 1] AS dtype
    FROM slots0 s0 JOIN feed_specs f USING (feed_name)
  ),
  fields AS (
    SELECT p.file_name, p.line_no, s.position::INTEGER AS position, s.tokengroup, s.tokentemplate, s.dtype,
           p.fields[s.position] AS raw_value
    FROM pw p JOIN slots s USING (feed_name)
    WHERE p.field_count = p.width AND s.position BETWEEN 1 AND p.width
  ),
  fieldsn AS (
    SELECT *, CASE WHEN dtype = 'int' THEN {norm_int('raw_value')} WHEN dtype = 'str' THEN {norm_str('raw_value')}
                   ELSE nullif({strip('raw_value')}, '') END AS normalized
    FROM fields
  )"""

PROFILE_FEED_ENCODING = f"""
WITH {_LINES}
SELECT file_name, lines::BIGINT AS lines, valid_utf8_lines::BIGINT AS valid_utf8_lines,
       non_ascii_lines::BIGINT AS non_ascii_lines, valid_utf8_lines / lines AS valid_share, encoding
FROM enc2
"""

DECODE_FEED_LINES = f"""
WITH {_LINES}
SELECT file_name, line_no, replace(encoding, 'ascii', 'utf-8') AS encoding, text FROM decoded
"""

PARSE_FEED_FIELDS = f"""
WITH {_LINES}
SELECT file_name, line_no, feed_name, field_count::INTEGER AS field_count, fields FROM counted
"""

QUARANTINE_MALFORMED_LINES = f"""
WITH {_LINES}
SELECT file_name, line_no, field_count::INTEGER AS field_count, width::INTEGER AS width, reason
FROM pw WHERE reason IS NOT NULL
"""

CHECK_FEED_SPECS = f"""
WITH {_LINES}
SELECT s.feed_name, s.position::INTEGER AS position, 'position_out_of_range' AS problem
FROM slots s JOIN widths w USING (feed_name) WHERE s.position < 1 OR s.position > w.width
UNION ALL
SELECT feed_name, NULL::INTEGER, 'list_length' FROM feed_specs
WHERE len(tokengroup) <> len(col_position) OR len(tokentemplate) <> len(col_position) OR len(dtype) <> len(col_position)
UNION ALL
SELECT feed_name, position::INTEGER, 'unknown_dtype' FROM slots WHERE dtype IS NULL OR dtype NOT IN ('int', 'str')
UNION ALL
SELECT feed_name, NULL::INTEGER, 'no_files' FROM feed_specs WHERE feed_name NOT IN (SELECT feed_name FROM widths)
"""

DUPLICATE_FILE_DELIVERIES = """
WITH per_line AS (
  SELECT file_name, line_no, count(*) AS n, count(DISTINCT raw) AS variants FROM feed_lines GROUP BY ALL
)
SELECT file_name, max(n)::BIGINT AS copies, count(*)::BIGINT AS distinct_lines, bool_and(variants = 1) AS identical
FROM per_line GROUP BY file_name HAVING max(n) > 1
"""

EXTRACT_SENSITIVE_FIELDS = f"""
WITH {_LINES}
SELECT file_name, line_no, position, tokengroup, tokentemplate, raw_value, normalized FROM fieldsn
"""

DETECT_SENSITIVE_POSITIONS = f"""
WITH {_LINES},
  e AS (
    SELECT feed_name, unnest(range(1, len(fields) + 1)) AS position, unnest(fields) AS field
    FROM pw WHERE field_count = width
  ),
  g AS (
    SELECT feed_name, position::INTEGER AS position,
           count(*) FILTER (WHERE field IS NOT NULL AND {strip('field')} <> '') AS nb,
           count(*) FILTER (WHERE field IS NOT NULL AND {strip('field')} <> '' AND
             regexp_full_match(replace(replace({strip('field')}, '-', ''), '.0', ''), '[0-9]{{9}}')) AS idn,
           count(*) FILTER (WHERE field IS NOT NULL AND {strip('field')} <> '' AND
             regexp_full_match({strip('field')}, '[A-Za-z][0-9]{{6,12}}')) AS lic
    FROM e GROUP BY ALL
  ),
  k AS (
    SELECT feed_name, position, 'national_id' AS kind, idn / nb AS share FROM g WHERE nb > 0
    UNION ALL SELECT feed_name, position, 'licence', lic / nb FROM g WHERE nb > 0
  )
SELECT k.feed_name, k.position, k.kind, k.share, coalesce(list_contains(f.col_position, k.position), false) AS configured
FROM k LEFT JOIN feed_specs f USING (feed_name) WHERE k.share >= 0.5
"""

FEED_QUALITY_REPORT = f"""
WITH {_LINES}
SELECT file_name, position, dtype, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE raw_value IS NULL OR {strip('raw_value')} = '')::BIGINT AS blank,
       count(*) FILTER (WHERE upper({strip('raw_value')}) IN ('NA', 'N/A', 'NULL', '-'))::BIGINT AS null_like,
       count(DISTINCT normalized)::BIGINT AS distinct_normalized
FROM fieldsn GROUP BY ALL
"""

TOKENIZE_FEED_FILES = f"""
WITH {_LINES},
  bad AS (SELECT DISTINCT p.feed_name FROM pw p LEFT JOIN feed_specs s USING (feed_name)
          WHERE s.feed_name IS NULL OR s.delimiter IS NULL
             OR len(list_filter(s.col_position, lambda x: x < 1 OR x > p.width)) > 0
             OR len(list_distinct(s.col_position)) <> len(s.col_position)
             OR len(list_filter(s.dtype, lambda x: x IN ('int', 'str'))) <> len(s.col_position)
             OR len(s.tokengroup) <> len(s.col_position) OR len(s.tokentemplate) <> len(s.col_position)),
  per AS (SELECT file_name, feed_name, count(*) AS rows_in, count(reason) AS q FROM pw GROUP BY ALL)
SELECT file_name, feed_name,
       CASE WHEN feed_name IN (SELECT feed_name FROM bad) THEN 'bad_spec' ELSE 'ok' END AS status,
       rows_in::BIGINT AS rows_in,
       (CASE WHEN feed_name IN (SELECT feed_name FROM bad) THEN 0 ELSE rows_in - q END)::BIGINT AS rows_out,
       (CASE WHEN feed_name IN (SELECT feed_name FROM bad) THEN 0 ELSE q END)::BIGINT AS rows_quarantined
FROM per
"""

