"""Independent SQL statements (DuckDB) for the jobs in ``vaultline.plans.service``.

DuckDB's JSON reader rejects raw control characters inside strings, so the statements
escape them as \\u00XX before parsing; the replies contain no other raw control bytes.
"""


def _escaped(col: str) -> str:
    out = col
    for c in range(32):
        out = f"replace({out}, chr({c}), '\\u{c:04x}')"
    return out


_DECODED = f"""
  d AS (
    SELECT call_id, direction, tokengroup, tokentemplate, sent_at, http_status, reply_body,
           from_json(request_body, '[{{"data":"VARCHAR","token":"VARCHAR"}}]') AS req,
           CASE WHEN ltrim(reply_body) LIKE '[%'
                THEN from_json({_escaped('reply_body')}, '[{{"token":"VARCHAR","data":"VARCHAR","status":"VARCHAR"}}]')
           END AS rep
    FROM service_calls
  ),
  z AS (
    SELECT call_id, direction, pos - 1 AS position,
           CASE WHEN direction = 'tokenize' THEN req[pos].data ELSE req[pos].token END AS sent,
           CASE WHEN pos <= len(rep) THEN
             CASE WHEN direction = 'tokenize' THEN rep[pos].token ELSE rep[pos].data END END AS received,
           CASE WHEN pos > len(rep) THEN 'missing' ELSE rep[pos].status END AS status
    FROM (SELECT *, unnest(range(1, len(req) + 1)) AS pos FROM d WHERE http_status = 200 AND rep IS NOT NULL)
  )"""

SERVICE_REPLY_AUDIT = f"""
WITH {_DECODED}, a AS (
  SELECT call_id, direction, http_status, reply_body, len(req)::BIGINT AS n_request, len(rep)::BIGINT AS n_reply,
         CASE WHEN rep IS NOT NULL THEN len(list_filter(rep, lambda x: coalesce(x.status, '') <> 'OK' OR
              (CASE WHEN direction = 'tokenize' THEN x.token ELSE x.data END) IS NULL)) END::BIGINT AS n_failed
  FROM d
)
SELECT call_id, direction, http_status, n_request, n_reply, n_failed,
       CASE WHEN http_status = 401 THEN 'unauthorized'
            WHEN http_status <> 200 OR reply_body IS NULL OR n_reply IS NULL THEN 'unavailable'
            WHEN n_reply <> n_request THEN 'short_reply'
            WHEN n_failed > 0 THEN 'failed_entries' ELSE 'ok' END AS outcome
FROM a
"""

SERVICE_CALL_STATS = f"""
WITH {_DECODED}
SELECT CAST(sent_at AS DATE) AS day, direction, tokengroup, tokentemplate, count(*)::BIGINT AS calls,
       coalesce(sum(len(req)), 0)::BIGINT AS "values",
       count(*) FILTER (WHERE http_status = 200 AND len(rep) = len(req))::BIGINT AS ok_calls,
       count(*) FILTER (WHERE http_status = 401)::BIGINT AS unauthorized,
       count(*) FILTER (WHERE http_status <> 200 AND http_status <> 401)::BIGINT AS unavailable,
       count(*) FILTER (WHERE http_status = 200 AND len(rep) <> len(req))::BIGINT AS short_replies,
       sum(CASE WHEN rep IS NOT NULL THEN len(list_filter(rep, lambda x: coalesce(x.status, '') <> 'OK')) ELSE 0 END)::BIGINT
         AS failed_entries
FROM d GROUP BY ALL
"""

ZIP_SERVICE_REPLIES = f"""
WITH {_DECODED}
SELECT call_id, position::INTEGER AS position, direction, sent, received, status FROM z
"""

FAILED_SERVICE_ENTRIES = f"""
WITH {_DECODED}
SELECT call_id, position::INTEGER AS position, direction,
       CASE WHEN status = 'missing' THEN 'missing' WHEN coalesce(status, '') <> 'OK' THEN 'status'
            WHEN received IS NULL THEN 'null_value' END AS reason
FROM z
WHERE status = 'missing' OR coalesce(status, '') <> 'OK' OR received IS NULL
"""
