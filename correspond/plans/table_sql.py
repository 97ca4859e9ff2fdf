"""SQL statements of what the table, sync and quality jobs return (DuckDB dialect).

Each constant states one job's result over the tables ``messages``,
``recipients``, ``accounts``, ``identities``, ``listings``, ``syncs``,
``failures``, ``raw_headers`` and ``progress_events``, using the same default
parameters as ``plans.table_jobs``.  Tests run them in DuckDB and compare rows.
"""

from __future__ import annotations

from correspond.plans.report_sql import with_directory
from correspond.plans.table_jobs import AS_OF_TS, NOW
from correspond.sources.tables import MESSAGE_COLUMNS

_MSG_COLS = ("message_id, thread_id, timezone('UTC', received) AS received, from_real_name, "
             "from_email_address, subject, snippet, size_estimate, timezone('UTC', date) AS date, "
             "uid, user_id, timezone('UTC', created_at) AS created_at")

TENANT_SCAN_SQL = f"""
SELECT {_MSG_COLS} FROM messages
WHERE user_id IN (SELECT id FROM accounts WHERE created_base_tables IS NOT NULL)"""

AS_OF_SCAN_SQL = f"""
SELECT {_MSG_COLS} FROM messages
WHERE created_at <= TIMESTAMPTZ '{AS_OF_TS}+00'"""

CLUSTERED_FACT_WRITE_SQL = f"SELECT {_MSG_COLS} FROM messages"

PRIMARY_KEY_CHECK_SQL = """
SELECT 'messages' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, message_id FROM messages) k)
         AS distinct_keys,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT user_id, message_id FROM messages) k)
         AS ok
FROM messages"""

LOWER_CASE_CHECK_SQL = """
SELECT user_id, count(DISTINCT recipient_email_address) AS distinct_raw,
       count(DISTINCT lower(recipient_email_address)) AS distinct_lower,
       count(DISTINCT recipient_email_address) = count(DISTINCT lower(recipient_email_address))
         AS ok,
       count(*) FILTER (WHERE recipient_email_address <> lower(recipient_email_address))
         AS not_lower
FROM recipients GROUP BY user_id"""

DUPLICATE_ROWS_SQL = f"""
SELECT {_MSG_COLS} FROM messages m
WHERE user_id IS NOT NULL AND message_id IS NOT NULL
  AND (SELECT count(*) FROM messages d
       WHERE d.user_id = m.user_id AND d.message_id = m.message_id) > 1"""

STALE_SYNCS_SQL = f"""
SELECT user_id, total_messages, messages_indexed, status_message,
       timezone('UTC', last_indexed) AS last_indexed,
       TIMESTAMP '{NOW}' AS last_requested, last_msg_uid
FROM syncs
WHERE last_requested IS NULL
   OR last_requested < TIMESTAMPTZ '{NOW}+00' - INTERVAL 5 MINUTE"""

# Listing lines from each tenant's cursor on, and the backlog cut into batches.
_SYNC_CTES = """
cursors AS (
  SELECT user_id, CASE WHEN max(last_msg_uid) >= 1 THEN max(last_msg_uid) ELSE 1 END AS cursor
  FROM syncs GROUP BY user_id),
listed AS (
  SELECT l.user_id, l.uid,
         lower(hex(CAST(regexp_extract(l.line, '(^|[^\\w-])X-GM-MSGID (\\d+)', 2) AS UBIGINT)))
           AS message_id,
         CAST(regexp_extract(l.line, '(^|[^\\w-])UID (\\d+)', 2) AS BIGINT) AS msg_uid,
         coalesce(c.cursor, 1) AS cursor
  FROM listings l LEFT JOIN cursors c ON c.user_id = l.user_id
  WHERE regexp_matches(l.line, '(^|[^\\w-])X-GM-MSGID \\d+')
    AND regexp_matches(l.line, '(^|[^\\w-])UID \\d+')),
listing_parse AS (
  SELECT user_id, uid, message_id, msg_uid FROM listed WHERE msg_uid >= cursor),
missing_messages AS (
  SELECT DISTINCT p.user_id, p.uid, p.message_id, p.msg_uid FROM listing_parse p
  WHERE NOT EXISTS (SELECT 1 FROM messages m
                    WHERE m.user_id = p.user_id AND m.message_id = p.message_id)
    AND NOT EXISTS (SELECT 1 FROM failures f
                    WHERE f.user_id = p.user_id AND f.message_id = p.message_id)),
numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY user_id, uid ORDER BY msg_uid, message_id) - 1)
              // 1000 AS batch
  FROM missing_messages),
sync_batches AS (
  SELECT user_id, uid, message_id, msg_uid, batch,
         max(msg_uid) OVER (PARTITION BY user_id, uid, batch) AS cursor_after
  FROM numbered),
islands AS (
  SELECT user_id, uid, batch, msg_uid,
         msg_uid - row_number() OVER (PARTITION BY user_id, uid, batch ORDER BY msg_uid) AS grp
  FROM (SELECT DISTINCT user_id, uid, batch, msg_uid FROM sync_batches) d),
spans AS (
  SELECT user_id, uid, batch, min(msg_uid) AS lo, max(msg_uid) AS hi, count(*) AS n
  FROM islands GROUP BY user_id, uid, batch, grp),
uid_spans AS (
  SELECT s.user_id, s.uid, s.batch, s.lo, s.hi FROM spans s
  WHERE NOT (s.n = 2 AND s.lo < (SELECT max(lo) FROM spans t
                                 WHERE t.user_id = s.user_id AND t.uid = s.uid
                                   AND t.batch = s.batch))
  UNION ALL
  SELECT s.user_id, s.uid, s.batch, v.x, v.x FROM spans s,
         LATERAL (SELECT unnest([s.lo, s.hi]) AS x) v
  WHERE s.n = 2 AND s.lo < (SELECT max(lo) FROM spans t
                            WHERE t.user_id = s.user_id AND t.uid = s.uid AND t.batch = s.batch))
"""


def _with_sync() -> str:
    return "WITH " + _SYNC_CTES.strip() + "\n"


LISTING_PARSE_SQL = _with_sync() + "SELECT * FROM listing_parse"
MISSING_MESSAGES_SQL = _with_sync() + "SELECT * FROM missing_messages"
SYNC_BATCHES_SQL = _with_sync() + "SELECT * FROM sync_batches"
UID_SPANS_SQL = _with_sync() + "SELECT * FROM uid_spans"
UID_SPAN_STRINGS_SQL = _with_sync() + """
SELECT user_id, uid, batch,
       string_agg(CASE WHEN lo = hi THEN CAST(lo AS VARCHAR)
                       ELSE CAST(lo AS VARCHAR) || ':' || CAST(hi AS VARCHAR) END, ','
                  ORDER BY lo) AS spans
FROM uid_spans GROUP BY user_id, uid, batch"""
SYNC_PROGRESS_SQL = _with_sync() + """,
accounts_listed AS (
  SELECT DISTINCT p.user_id, p.uid, coalesce(c.cursor, 1) AS cursor
  FROM listing_parse p LEFT JOIN cursors c ON c.user_id = p.user_id),
saved AS (SELECT user_id, count(DISTINCT message_id) AS saved FROM messages GROUP BY user_id),
missing_n AS (SELECT user_id, uid, count(*) AS missing FROM missing_messages GROUP BY 1, 2),
ends AS (SELECT user_id, uid, batch, max(cursor_after) AS c FROM sync_batches GROUP BY 1, 2, 3),
nb AS (SELECT user_id, uid, count(*) AS b FROM ends GROUP BY 1, 2),
steps AS (
  SELECT user_id, uid, 0 AS step, cursor AS last_msg_uid FROM accounts_listed
  UNION ALL
  SELECT user_id, uid, batch + 1, c FROM ends)
SELECT s.user_id, s.uid, s.step,
       coalesce(v.saved, 0) + coalesce(m.missing, 0) AS total,
       CASE WHEN s.step = coalesce(b.b, 0) THEN 0
            ELSE coalesce(m.missing, 0) - s.step * 1000 END AS missing_before,
       s.last_msg_uid
FROM steps s
JOIN accounts_listed a ON a.user_id = s.user_id AND a.uid = s.uid
LEFT JOIN saved v ON v.user_id = s.user_id
LEFT JOIN missing_n m ON m.user_id = s.user_id AND m.uid = s.uid
LEFT JOIN nb b ON b.user_id = s.user_id AND b.uid = s.uid"""

# Progress notices: a JSON object with integer counts and a string account id.
_PROGRESS_CTES = """WITH
valid AS (
  SELECT event_time, payload::JSON AS j FROM progress_events
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'),
typed AS (
  SELECT event_time,
         CAST(j->>'num_total_messages' AS BIGINT) AS num_total_messages,
         CAST(j->>'num_missing' AS BIGINT) AS num_missing,
         CAST(j->>'last_msg_uid' AS BIGINT) AS last_msg_uid,
         j->>'tenant_uid' AS tenant_uid
  FROM valid
  WHERE json_type(j, '$.num_total_messages') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.num_missing') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.last_msg_uid') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.tenant_uid') = 'VARCHAR'),
owned AS (
  SELECT t.*, i.user_id FROM typed t
  JOIN (SELECT DISTINCT uid, user_id FROM identities WHERE provider = 'google') i
    ON i.uid = t.tenant_uid),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY event_time DESC, num_missing, last_msg_uid DESC) AS r
    FROM owned) x WHERE r = 1),
state AS (
  SELECT user_id, num_total_messages AS total_messages,
         num_total_messages - num_missing AS messages_indexed,
         CASE WHEN num_total_messages - num_missing < num_total_messages
              THEN 'Indexing in progress' ELSE 'Indexing complete' END AS status_message,
         timezone('UTC', event_time) AS last_indexed, last_msg_uid
  FROM latest)
"""

SYNC_STATE_STREAM_SQL = _PROGRESS_CTES + "SELECT * FROM state"

SYNC_STATUS_REPORT_SQL = _PROGRESS_CTES + """
SELECT a.id AS user_id, coalesce(s.total_messages, 0) AS total_messages,
       coalesce(s.messages_indexed, 0) AS messages_indexed,
       coalesce(s.status_message, 'Initializing') AS status_message, s.last_indexed,
       CASE WHEN coalesce(s.total_messages, 0) = 0 THEN 0
            ELSE floor(s.messages_indexed * 100 / s.total_messages) END AS percent,
       a.created_base_tables IS NOT NULL AND s.last_indexed IS NOT NULL AS ready,
       timezone('UTC', a.created_base_tables) AS created_base_tables,
       timezone('UTC', a.updated_derived_tables) AS updated_derived_tables
FROM (SELECT DISTINCT * FROM accounts) a LEFT JOIN state s ON s.user_id = a.id"""

STALE_DERIVED_REFRESH_SQL = f"""
SELECT id AS user_id, TIMESTAMP '{NOW}' AS refreshed_at FROM accounts
WHERE id IN (SELECT user_id FROM messages)
  AND (updated_derived_tables IS NULL
       OR updated_derived_tables < TIMESTAMPTZ '{NOW}+00' - INTERVAL 60 MINUTE)"""

DERIVED_REBUILD_SQL = with_directory() + """
SELECT t.user_id,
       coalesce(d.correspondents, 0) AS correspondents, coalesce(d.addresses, 0) AS addresses,
       coalesce(i.n, 0) AS inbound, coalesce(o.n, 0) AS outbound
FROM (SELECT DISTINCT user_id FROM messages) t
LEFT JOIN (SELECT user_id, count(DISTINCT correspondent_id) AS correspondents,
                  count(*) AS addresses FROM directory GROUP BY user_id) d USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM inbound_messages GROUP BY user_id) i USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM outbound_edges GROUP BY user_id) o USING (user_id)"""

SNAPSHOT_EXPORT_SQL = """
SELECT 'messages' AS table_name, count(*) AS rows FROM messages
UNION ALL
SELECT 'recipients', count(*) FROM recipients"""

STAGING_CSV_EXPORT_SQL = """
SELECT 'messages' AS table_name, user_id, timezone('UTC', created_at) AS created_at,
       count(*) AS rows
FROM messages GROUP BY 2, 3
UNION ALL
SELECT 'recipients', user_id, timezone('UTC', created_at), count(*) FROM recipients GROUP BY 2, 3"""

# A dump read back: text exactly as stored, NULL text as '', no size estimate.
SNAPSHOT_READ_SQL = """
SELECT coalesce(message_id, '') AS message_id, coalesce(thread_id, '') AS thread_id,
       timezone('UTC', received) AS received, coalesce(from_real_name, '') AS from_real_name,
       coalesce(from_email_address, '') AS from_email_address, coalesce(subject, '') AS subject,
       coalesce(snippet, '') AS snippet, timezone('UTC', date) AS date, coalesce(uid, '') AS uid,
       user_id, timezone('UTC', created_at) AS created_at
FROM messages"""

# A restore: every column back, empty text as NULL.
_RESTORED = """
SELECT nullif(message_id, '') AS message_id, nullif(thread_id, '') AS thread_id,
       timezone('UTC', received) AS received, nullif(from_real_name, '') AS from_real_name,
       nullif(from_email_address, '') AS from_email_address, nullif(subject, '') AS subject,
       nullif(snippet, '') AS snippet, size_estimate, timezone('UTC', date) AS date,
       nullif(uid, '') AS uid, user_id, timezone('UTC', created_at) AS created_at
FROM messages"""

SNAPSHOT_RESTORE_SQL = _RESTORED

RESULT_COMPARE_SQL = f"""
WITH a AS (SELECT {_MSG_COLS} FROM messages), b AS ({_RESTORED})
SELECT 'a_only' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b) x
UNION ALL
SELECT 'b_only' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a) y"""

STAGING_CSV_LOAD_SQL = """
SELECT message_id, thread_id, CAST(date_trunc('second', timezone('UTC', received)) AS TIMESTAMP)
         AS received,
       from_real_name, from_email_address, subject, snippet, size_estimate,
       CAST(date_trunc('second', timezone('UTC', date)) AS TIMESTAMP) AS date, uid, user_id,
       CAST(date_trunc('second', timezone('UTC', created_at)) AS TIMESTAMP) AS created_at
FROM messages"""

ENVELOPE_PARSE_SQL = """
SELECT user_id, uid,
       lower(hex(CAST(regexp_extract(envelope, '(^|[^\\w-])X-GM-MSGID (\\d+)', 2) AS UBIGINT)))
         AS message_id,
       lower(hex(CAST(regexp_extract(envelope, '(^|[^\\w-])X-GM-THRID (\\d+)', 2) AS UBIGINT)))
         AS thread_id,
       CAST(regexp_extract(envelope, '(^|[^\\w-])UID (\\d+)', 2) AS BIGINT) AS msg_uid,
       timezone('UTC', landed_at) AS landed_at
FROM raw_headers
WHERE regexp_matches(envelope, '(^|[^\\w-])X-GM-MSGID \\d+')
  AND regexp_matches(envelope, '(^|[^\\w-])X-GM-THRID \\d+')
  AND regexp_matches(envelope, '(^|[^\\w-])UID \\d+')"""

SYNC_AUDIT_SQL = _with_sync() + """, ids AS (
  SELECT user_id, uid, message_id, max(msg_uid) < any_value(cursor) AS passed,
         EXISTS (SELECT 1 FROM messages m WHERE m.user_id = l.user_id AND m.message_id = l.message_id) AS loaded,
         EXISTS (SELECT 1 FROM failures f WHERE f.user_id = l.user_id AND f.message_id = l.message_id) AS failed
  FROM listed l GROUP BY user_id, uid, message_id),
gone AS (
  SELECT user_id, uid, count(DISTINCT message_id) AS gone FROM messages m
  WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.user_id = m.user_id AND l.message_id = m.message_id)
  GROUP BY user_id, uid)
SELECT i.user_id, i.uid, count(*) AS listed, count(*) FILTER (WHERE loaded) AS loaded,
       count(*) FILTER (WHERE failed AND NOT loaded) AS failed,
       count(*) FILTER (WHERE NOT failed AND NOT loaded) AS missing,
       count(*) FILTER (WHERE passed AND NOT failed AND NOT loaded) AS passed_over,
       coalesce(any_value(g.gone), 0) AS gone
FROM ids i LEFT JOIN gone g ON g.user_id = i.user_id AND g.uid = i.uid
GROUP BY i.user_id, i.uid"""

FACT_REPAIR_SQL = f"""
SELECT {_MSG_COLS} FROM messages
QUALIFY row_number() OVER (PARTITION BY user_id, message_id ORDER BY {", ".join(
    f"{column} NULLS FIRST" for column in ["created_at", *MESSAGE_COLUMNS])}) = 1"""
