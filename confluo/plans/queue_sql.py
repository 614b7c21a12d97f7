"""DuckDB SQL stating the results of the queue jobs that need no name matching."""

_HEADER = "regexp_replace(split_part(body, ';', 1), '^\\s+|\\s+$', '', 'g') = 'Ano'"

_DATA_LINES = f"""
data_lines AS (
  SELECT message_id, any_value(object_key) AS object_key, any_value(line_no) AS line_no,
         any_value(sent_at) AS sent_at, any_value(body) AS body
  FROM queue_messages GROUP BY message_id
  HAVING NOT ({_HEADER.replace('body', 'any_value(body)')}))"""

QUEUE_DATA_LINES = "WITH" + _DATA_LINES + "\nSELECT * FROM data_lines"

QUEUE_INSTITUTION_FIELD = "WITH" + _DATA_LINES + """
SELECT message_id, string_split(body, ';')[6] AS institution, CAST(len(string_split(body, ';')) AS INTEGER) AS field_count
FROM data_lines
WHERE len(string_split(body, ';')) >= 6 AND string_split(body, ';')[6] <> ''
"""

QUEUE_REDELIVERY_REPORT = f"""
WITH per AS (
  SELECT object_key, message_id, count(*) AS n, max(CASE WHEN {_HEADER} THEN 1 ELSE 0 END) AS hdr,
         min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM queue_messages GROUP BY object_key, message_id)
SELECT object_key, count(*) AS messages, sum(n) AS deliveries, count(*) FILTER (WHERE n > 1) AS redelivered,
       CAST(sum(hdr) AS BIGINT) AS header_messages, min(first_sent) AS first_sent, max(last_sent) AS last_sent
FROM per GROUP BY object_key
"""
