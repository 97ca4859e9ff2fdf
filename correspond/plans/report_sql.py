"""SQL statements of what the mailbox reports return, in DuckDB's dialect.

Each constant states, over the tables ``messages``, ``recipients``,
``accounts`` and ``identities`` (and ``calendar_days`` built inline), what one
report returns.  The statements follow the straightforward logical shape --
full joins of daily aggregates, plain ``rank()`` and ``row_number()`` windows,
a dense day grid -- so that they check the Spark plans, which take shortcuts,
independently.  Tests run them in DuckDB and compare rows.

Timestamps are compared as UTC wall-clock values (``timezone('UTC', x)``).
"""

from __future__ import annotations

from correspond.plans.jobs import (
    ALL_TIME_START,
    AS_OF,
    CHANGES_FROM,
    RANK_FROM,
    SEARCH_TEXT,
    TOP_K,
    TOP_SERIES_K,
    one_year_start,
)

# The 'Last, First' rewrite rule as a DuckDB (RE2) pattern and replacement.
_REWRITE = r"regexp_replace({c}, '^([A-Z][a-z]*),[ ]?([A-Z][a-z]*)([ ][A-Z][.]?)?$', '\2\3 \1')"


def _rewrite(c: str) -> str:
    return _REWRITE.format(c=c)


def _day(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


def _ts(c: str) -> str:
    return f"timezone('UTC', {c})"


MESSAGE_SELECT = (
    "message_id, thread_id, {received} AS received, from_real_name, from_email_address, "
    "subject, snippet, size_estimate, {date} AS date, uid, user_id, {created_at} AS created_at"
).format(received=_ts("received"), date=_ts("date"), created_at=_ts("created_at"))

# The directory and the resolved views, shared by every report below.
DIRECTORY_CTES = f"""
sender_name_pairs AS (
  SELECT user_id, lower(from_email_address) AS email_address,
         coalesce(nullif({_rewrite('from_real_name')}, ''), from_email_address) AS correspondent_name,
         count(*) AS message_count
  FROM messages
  WHERE length(from_email_address) > 0
  GROUP BY 1, 2, 3),
recipient_name_pairs AS (
  SELECT user_id, lower(recipient_email_address) AS email_address,
         coalesce(nullif({_rewrite('recipient_real_name')}, ''), recipient_email_address)
           AS correspondent_name,
         count(*) AS message_count
  FROM recipients
  WHERE length(recipient_email_address) > 0
  GROUP BY 1, 2, 3),
recipient_only_addresses AS (
  SELECT user_id, email_address FROM recipient_name_pairs
  EXCEPT
  SELECT user_id, email_address FROM sender_name_pairs),
recipient_only_name_pairs AS (
  SELECT r.* FROM recipient_name_pairs r
  JOIN recipient_only_addresses a USING (user_id, email_address)),
all_name_pairs AS (
  SELECT * FROM sender_name_pairs
  UNION ALL
  SELECT * FROM recipient_only_name_pairs),
ranked_all_name_pairs AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, email_address
                                    ORDER BY message_count DESC, correspondent_name) AS INTEGER) AS rank
  FROM all_name_pairs),
own_emails AS (
  SELECT DISTINCT user_id, email FROM identities WHERE email IS NOT NULL),
owner_sent AS (
  SELECT DISTINCT m.user_id, m.message_id FROM messages m
  JOIN own_emails o ON o.user_id = m.user_id AND o.email = m.from_email_address),
owner_recipients AS (
  SELECT DISTINCT r.user_id, lower(r.recipient_email_address) AS email_address
  FROM recipients r JOIN owner_sent s ON s.user_id = r.user_id AND s.message_id = r.message_id),
ranked_name_pairs AS (
  SELECT p.* FROM ranked_all_name_pairs p
  JOIN owner_recipients o USING (user_id, email_address)),
own_lower AS (
  SELECT DISTINCT user_id, lower(email) AS email_address FROM identities WHERE email IS NOT NULL),
best_names AS (
  SELECT o.user_id, o.email_address, a.real_name AS correspondent_name
  FROM own_lower o JOIN accounts a ON a.id = o.user_id
  WHERE a.real_name IS NOT NULL
  UNION ALL
  SELECT p.user_id, p.email_address, p.correspondent_name
  FROM ranked_name_pairs p
  WHERE p.rank = 1
    AND NOT EXISTS (SELECT 1 FROM own_lower o
                    WHERE o.user_id = p.user_id AND o.email_address = p.email_address)),
correspondent_ids AS (
  SELECT user_id, correspondent_name,
         row_number() OVER (PARTITION BY user_id ORDER BY correspondent_name) AS correspondent_id
  FROM (SELECT DISTINCT user_id, correspondent_name FROM best_names) n),
directory AS (
  SELECT b.user_id, c.correspondent_id, b.correspondent_name, b.email_address
  FROM best_names b JOIN correspondent_ids c USING (user_id, correspondent_name)),
owner_ids AS (
  SELECT c.user_id, c.correspondent_id AS owner_id
  FROM correspondent_ids c JOIN accounts a
    ON a.id = c.user_id AND a.real_name = c.correspondent_name),
resolved_messages AS (
  SELECT m.message_id, m.thread_id, {_ts('m.received')} AS received, m.from_real_name,
         m.from_email_address, m.subject, m.snippet, m.size_estimate, {_ts('m.date')} AS date,
         m.uid, m.user_id, {_ts('m.created_at')} AS created_at,
         d.correspondent_id AS from_correspondent_id,
         d.correspondent_name AS from_correspondent_name
  FROM messages m
  JOIN directory d ON d.user_id = m.user_id AND d.email_address = lower(m.from_email_address)),
resolved_edges AS (
  SELECT rm.*, r.recipient_real_name, r.recipient_email_address, r.recipient_type,
         d.correspondent_id AS recipient_correspondent_id,
         d.correspondent_name AS recipient_correspondent_name
  FROM resolved_messages rm
  JOIN recipients r ON r.user_id = rm.user_id AND r.message_id = rm.message_id
  JOIN directory d ON d.user_id = r.user_id AND d.email_address = lower(r.recipient_email_address)),
inbound_messages AS (
  SELECT rm.* FROM resolved_messages rm
  JOIN owner_ids o ON o.user_id = rm.user_id
  WHERE rm.from_correspondent_id <> o.owner_id
    AND EXISTS (SELECT 1 FROM resolved_edges e
                WHERE e.user_id = rm.user_id AND e.message_id = rm.message_id
                  AND e.recipient_correspondent_id = o.owner_id)),
outbound_edges AS (
  SELECT e.* FROM resolved_edges e
  JOIN owner_ids o ON o.user_id = e.user_id
  WHERE e.from_correspondent_id = o.owner_id AND e.recipient_correspondent_id <> o.owner_id),
daily_sent AS (
  SELECT user_id, CAST(coalesce(received, date) AS DATE) AS dt,
         recipient_correspondent_id AS correspondent_id,
         min(recipient_correspondent_name) AS correspondent_name,
         count(*) AS messages_sent
  FROM outbound_edges GROUP BY 1, 2, 3),
daily_received AS (
  SELECT user_id, CAST(coalesce(received, date) AS DATE) AS dt,
         from_correspondent_id AS correspondent_id,
         min(from_correspondent_name) AS correspondent_name,
         count(*) AS messages_received
  FROM inbound_messages GROUP BY 1, 2, 3),
daily_exchanged AS (
  SELECT coalesce(s.user_id, r.user_id) AS user_id,
         coalesce(s.dt, r.dt) AS dt,
         coalesce(s.correspondent_id, r.correspondent_id) AS correspondent_id,
         coalesce(s.correspondent_name, r.correspondent_name) AS correspondent_name,
         coalesce(s.messages_sent, 0) AS messages_sent,
         coalesce(r.messages_received, 0) AS messages_received,
         coalesce(s.messages_sent, 0) + coalesce(r.messages_received, 0) AS messages_exchanged
  FROM daily_sent s FULL JOIN daily_received r
    ON s.user_id = r.user_id AND s.dt = r.dt AND s.correspondent_id = r.correspondent_id),
first_last_received AS (
  SELECT user_id, from_correspondent_id AS correspondent_id,
         min(from_correspondent_name) AS correspondent_name,
         min(coalesce(received, date)) AS first_received,
         max(coalesce(received, date)) AS last_received
  FROM inbound_messages GROUP BY 1, 2),
first_last_sent AS (
  SELECT user_id, recipient_correspondent_id AS correspondent_id,
         min(recipient_correspondent_name) AS correspondent_name,
         min(coalesce(received, date)) AS first_sent,
         max(coalesce(received, date)) AS last_sent
  FROM outbound_edges GROUP BY 1, 2)
"""


def exchanged_since_cte(name: str, start: str) -> str:
    return f"""
{name} AS (
  SELECT user_id, correspondent_id, min(correspondent_name) AS correspondent_name,
         sum(messages_sent) AS messages_sent, sum(messages_received) AS messages_received,
         sum(messages_exchanged) AS messages_exchanged
  FROM daily_exchanged WHERE dt >= DATE '{start}'
  GROUP BY 1, 2),
{name}_ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY user_id ORDER BY messages_exchanged DESC) AS INTEGER)
            AS mx_rank
  FROM {name})"""


def with_directory(*extra_ctes: str) -> str:
    parts = [DIRECTORY_CTES.strip()] + [c.strip() for c in extra_ctes]
    return "WITH " + ",\n".join(parts) + "\n"


def top_correspondents_sql(start: str, k: int = 75, min_sent: int = 5) -> str:
    return with_directory(exchanged_since_cte("since", start)) + f"""
SELECT user_id, correspondent_name, messages_sent, messages_received, messages_exchanged,
       last_contact
FROM (
  SELECT s.user_id, s.correspondent_name, s.messages_sent, s.messages_received,
         s.messages_exchanged,
         CASE WHEN r.last_received > t.last_sent THEN r.last_received
              ELSE t.last_sent END AS last_contact,
         row_number() OVER (PARTITION BY s.user_id
                            ORDER BY s.messages_exchanged DESC, s.correspondent_name) AS pos
  FROM since s
  JOIN first_last_received r USING (user_id, correspondent_id)
  JOIN first_last_sent t USING (user_id, correspondent_id)
  WHERE s.messages_sent > {min_sent}) x
WHERE pos <= {k}
"""


def _since(start: str) -> str:
    return exchanged_since_cte("since", start)


_CALENDAR_CTES = """
calendar_days AS (
  SELECT dt, year(dt) AS year, quarter(dt) AS quarter, month(dt) AS month,
         week(dt) AS week, day(dt) AS day, dayofweek(dt) AS dow, dayofyear(dt) AS doy,
         (dt - DATE '1970-01-01') + 1 AS odn,
         ((dt - DATE '1970-01-01') + 4) // 7 + 1 AS own
  FROM (SELECT CAST(d AS DATE) AS dt
        FROM range(TIMESTAMP '1970-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(d)) c),
mailbox_date_range AS (
  SELECT user_id, min(CAST(timezone('UTC', received) AS DATE)) AS min_date,
         max(CAST(timezone('UTC', received) AS DATE)) AS max_date
  FROM messages GROUP BY user_id),
mailbox_calendar AS (
  SELECT r.user_id, c.* FROM mailbox_date_range r
  JOIN calendar_days c ON c.dt BETWEEN r.min_date AND r.max_date),
dense_daily_grid AS (
  SELECT p.user_id, p.correspondent_id, p.correspondent_name, c.dt,
         coalesce(x.messages_exchanged, 0) AS messages_exchanged
  FROM (SELECT DISTINCT user_id, correspondent_id, correspondent_name FROM daily_exchanged) p
  JOIN mailbox_calendar c ON c.user_id = p.user_id
  LEFT JOIN daily_exchanged x
    ON x.user_id = p.user_id AND x.correspondent_id = p.correspondent_id AND x.dt = c.dt),
trailing_series AS (
  SELECT *,
    avg(messages_exchanged) OVER (PARTITION BY user_id, correspondent_id ORDER BY dt
                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mx_average7,
    sum(messages_exchanged) OVER (PARTITION BY user_id, correspondent_id ORDER BY dt
                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mx_trailing7,
    sum(messages_exchanged) OVER (PARTITION BY user_id, correspondent_id ORDER BY dt
                                  ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mx_trailing30,
    sum(messages_exchanged) OVER (PARTITION BY user_id, correspondent_id ORDER BY dt
                                  ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS mx_trailing90,
    sum(messages_exchanged) OVER (PARTITION BY user_id, correspondent_id ORDER BY dt
                                  ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS mx_trailing365
  FROM dense_daily_grid),
daily_rank_series AS (
  SELECT *, CAST(CASE WHEN dt >= DATE '{rank_from}'
                      THEN rank() OVER (PARTITION BY user_id, dt ORDER BY mx_trailing90 DESC)
                 END AS INTEGER) AS daily_rank
  FROM trailing_series),
historical_peaks AS (
  SELECT user_id, correspondent_id, correspondent_name,
         max_mx_trailing7, max_mx_trailing30, max_mx_trailing90,
         CAST(rank() OVER (PARTITION BY user_id ORDER BY max_mx_trailing90 DESC) AS INTEGER)
           AS historical_rank,
         top_daily_rank
  FROM (SELECT user_id, correspondent_id, correspondent_name,
               max(mx_trailing7) AS max_mx_trailing7, max(mx_trailing30) AS max_mx_trailing30,
               max(mx_trailing90) AS max_mx_trailing90, min(daily_rank) AS top_daily_rank
        FROM daily_rank_series GROUP BY 1, 2, 3) p)"""


def _series_ctes(rank_from: str) -> str:
    return _CALENDAR_CTES.format(rank_from=rank_from)


def _stats_ctes(as_of: str, rank_from: str) -> str:
    year_start = one_year_start(as_of)
    return ",\n".join([
        _series_ctes(rank_from).strip(),
        exchanged_since_cte("all_time", ALL_TIME_START).strip(),
        exchanged_since_cte("one_year", year_start).strip(),
        f"""correspondent_stats AS (
  SELECT a.user_id, a.correspondent_id, a.correspondent_name,
         y.messages_sent AS sent_1y, y.messages_received AS received_1y,
         y.messages_exchanged AS exchanged_1y, y.mx_rank AS rank_1y,
         a.messages_sent AS total_sent, a.messages_received AS total_received,
         a.messages_exchanged AS total_exchanged,
         p.max_mx_trailing30, p.max_mx_trailing90, p.historical_rank, p.top_daily_rank,
         CASE WHEN a.messages_sent <> 0
              THEN CAST(a.messages_received AS DOUBLE) / a.messages_sent END AS recv_sent_ratio,
         t.first_sent, r.first_received,
         CASE WHEN t.first_sent < r.first_received THEN t.first_sent
              ELSE r.first_received END AS first_contact,
         t.last_sent, r.last_received,
         CASE WHEN r.last_received > t.last_sent THEN r.last_received
              ELSE t.last_sent END AS last_contact,
         r.last_received > t.last_sent AS owed_mail,
         CAST(CASE WHEN r.last_received > t.last_sent
                   THEN DATE '{as_of}' - CAST(r.last_received AS DATE) ELSE 0 END AS INTEGER)
           AS days_owed
  FROM all_time_ranked a
  LEFT JOIN one_year_ranked y USING (user_id, correspondent_id)
  LEFT JOIN historical_peaks p USING (user_id, correspondent_id)
  LEFT JOIN first_last_sent t USING (user_id, correspondent_id)
  LEFT JOIN first_last_received r USING (user_id, correspondent_id)),
rank_drop AS (
  SELECT user_id, correspondent_id, correspondent_name, rank_1y AS current_rank,
         historical_rank, CAST(rank_1y - historical_rank AS INTEGER) AS rank_drop, last_sent,
         CAST(DATE '{as_of}' - CAST(last_sent AS DATE) AS INTEGER) AS last_sent_days,
         last_received
  FROM correspondent_stats)"""])


# The busiest correspondent over all tenants, the default subject of the
# one-correspondent reports.
_CHOSEN_CTE = """chosen AS (
  SELECT correspondent_name AS name FROM daily_exchanged
  GROUP BY correspondent_name
  ORDER BY sum(messages_exchanged) DESC, correspondent_name LIMIT 1)"""

_CORRESPONDENT_DAILY_CTE = """correspondent_daily AS (
  SELECT coalesce(r.user_id, s.user_id) AS user_id, coalesce(r.dt, s.dt) AS dt,
         coalesce(r.n, 0) AS messages_received, coalesce(s.n, 0) AS messages_sent
  FROM (SELECT user_id, CAST(received AS DATE) AS dt, count(*) AS n FROM inbound_messages
        WHERE from_correspondent_name = (SELECT name FROM chosen) GROUP BY 1, 2) r
  FULL JOIN (SELECT user_id, CAST(received AS DATE) AS dt, count(*) AS n FROM outbound_edges
        WHERE recipient_correspondent_name = (SELECT name FROM chosen) GROUP BY 1, 2) s
    ON r.user_id = s.user_id AND r.dt = s.dt)"""


def _bucket_sql(bucket: str) -> str:
    return _CALENDAR_CTES.split("mailbox_date_range AS")[0].rstrip().rstrip(",") + f""",
spans AS (
  SELECT user_id, min(dt) AS lo, max(dt) AS hi FROM correspondent_daily
  WHERE dt BETWEEN DATE '1970-01-01' AND DATE '2039-12-31' GROUP BY user_id),
bucketed AS (
  SELECT s.user_id, max(c.dt) AS dt,
         coalesce(sum(d.messages_received), 0) AS messages_received,
         coalesce(sum(d.messages_sent), 0) AS messages_sent
  FROM spans s JOIN calendar_days c ON c.dt BETWEEN s.lo AND s.hi
  LEFT JOIN correspondent_daily d ON d.user_id = s.user_id AND d.dt = c.dt
  GROUP BY s.user_id, {bucket})"""


SENDER_NAME_PAIRS_SQL = with_directory() + "SELECT * FROM sender_name_pairs"
RECIPIENT_NAME_PAIRS_SQL = with_directory() + "SELECT * FROM recipient_name_pairs"
RECIPIENT_ONLY_ADDRESSES_SQL = with_directory() + "SELECT * FROM recipient_only_addresses"
RECIPIENT_ONLY_NAME_PAIRS_SQL = with_directory() + "SELECT * FROM recipient_only_name_pairs"
ALL_NAME_PAIRS_SQL = with_directory() + "SELECT * FROM all_name_pairs"
RANKED_ALL_NAME_PAIRS_SQL = with_directory() + "SELECT * FROM ranked_all_name_pairs"
OWNER_RECIPIENTS_SQL = with_directory() + "SELECT * FROM owner_recipients"
RANKED_NAME_PAIRS_SQL = with_directory() + "SELECT * FROM ranked_name_pairs"
BEST_NAMES_SQL = with_directory() + "SELECT * FROM best_names"
CORRESPONDENT_IDS_SQL = with_directory() + "SELECT * FROM correspondent_ids"
DIRECTORY_SQL = with_directory() + "SELECT * FROM directory"
ALL_CORRESPONDENTS_SQL = with_directory() + (
    "SELECT * FROM directory ORDER BY correspondent_name, email_address")
CORRESPONDENT_ADDRESS_GROUPS_SQL = with_directory() + """
SELECT user_id, correspondent_id, correspondent_name,
       list_sort(list(email_address)) AS addresses, count(*) AS address_count
FROM directory GROUP BY 1, 2, 3"""
CORRESPONDENT_LOOKUP_SQL = with_directory(_CHOSEN_CTE) + """
SELECT user_id, correspondent_id, correspondent_name FROM correspondent_ids
WHERE correspondent_name = (SELECT name FROM chosen)"""
OWNER_PROFILES_SQL = """
SELECT DISTINCT i.user_id, a.real_name, i.email
FROM identities i JOIN accounts a ON a.id = i.user_id"""
OWNER_NAME_PAIRS_SQL = """
SELECT DISTINCT i.user_id, lower(i.email) AS email_address, a.real_name AS correspondent_name
FROM identities i JOIN accounts a ON a.id = i.user_id
WHERE i.email IS NOT NULL AND a.real_name IS NOT NULL"""
COMMA_NAME_AUDIT_SQL = f"""
SELECT user_id, real_name,
       CAST(CASE WHEN regexp_full_match(real_name,
            '^([A-Z][a-z]*),[ ]?([A-Z][a-z]*)([ ][A-Z][.]?)?$') THEN 1 ELSE 0 END AS INTEGER)
         AS match_count,
       {_rewrite('real_name')} AS rewritten
FROM (SELECT DISTINCT user_id, from_real_name AS real_name FROM messages
      WHERE strpos(from_real_name, ',') > 0) n
ORDER BY real_name"""
SEARCH_NAME_PAIRS_SQL = with_directory() + (
    f"SELECT * FROM sender_name_pairs WHERE contains(email_address, '{SEARCH_TEXT}') "
    "ORDER BY email_address")
RAW_SENDER_NAME_COUNTS_SQL = """
SELECT user_id, lower(from_email_address) AS email_address,
       coalesce(nullif(from_real_name, ''), from_email_address) AS correspondent_name,
       count(*) AS message_count
FROM messages GROUP BY 1, 2, 3"""
RAW_RECIPIENT_NAME_COUNTS_SQL = """
SELECT user_id, lower(recipient_email_address) AS email_address,
       coalesce(nullif(recipient_real_name, ''), recipient_email_address) AS correspondent_name,
       count(*) AS message_count
FROM recipients r
WHERE EXISTS (SELECT 1 FROM messages m WHERE m.user_id = r.user_id AND m.message_id = r.message_id)
GROUP BY 1, 2, 3"""
MESSAGE_COUNT_SQL = "SELECT user_id, count(*) AS message_count FROM messages GROUP BY user_id"
RESOLVED_MESSAGES_SQL = with_directory() + "SELECT * FROM resolved_messages"
RESOLVED_EDGES_SQL = with_directory() + "SELECT * FROM resolved_edges"
INBOUND_MESSAGES_SQL = with_directory() + "SELECT * FROM inbound_messages"
OUTBOUND_EDGES_SQL = with_directory() + "SELECT * FROM outbound_edges"
DAILY_SENT_SQL = with_directory() + "SELECT * FROM daily_sent"
DAILY_RECEIVED_SQL = with_directory() + "SELECT * FROM daily_received"
DAILY_EXCHANGED_SQL = with_directory() + "SELECT * FROM daily_exchanged"
EXCHANGED_SINCE_SQL = with_directory(_since(one_year_start(AS_OF))) + "SELECT * FROM since_ranked"
ALL_TIME_TOTALS_SQL = with_directory(_since(ALL_TIME_START)) + (
    "SELECT * FROM since_ranked ORDER BY user_id, correspondent_id")
RECEIVED_SENT_RATIO_SQL = with_directory(_since(ALL_TIME_START)) + """
SELECT *, CASE WHEN messages_sent <> 0
               THEN CAST(messages_received AS DOUBLE) / messages_sent END AS recv_sent_ratio
FROM since_ranked ORDER BY recv_sent_ratio DESC NULLS FIRST"""
FIRST_LAST_RECEIVED_SQL = with_directory() + "SELECT * FROM first_last_received"
FIRST_LAST_SENT_SQL = with_directory() + "SELECT * FROM first_last_sent"
TOP_CORRESPONDENTS_SQL = top_correspondents_sql(ALL_TIME_START, TOP_K)
TOP_CORRESPONDENTS_1Y_SQL = top_correspondents_sql(one_year_start(AS_OF), TOP_K)
MAILBOX_DATE_RANGE_SQL = """
SELECT user_id, min(CAST(timezone('UTC', received) AS DATE)) AS min_date,
       max(CAST(timezone('UTC', received) AS DATE)) AS max_date
FROM messages GROUP BY user_id"""
MAILBOX_CALENDAR_SQL = with_directory(_series_ctes(RANK_FROM)) + "SELECT * FROM mailbox_calendar"
DENSE_DAILY_GRID_SQL = with_directory(_series_ctes(RANK_FROM)) + "SELECT * FROM dense_daily_grid"
TRAILING_SERIES_SQL = with_directory(_series_ctes(RANK_FROM)) + "SELECT * FROM trailing_series"
DAILY_RANK_SERIES_SQL = with_directory(_series_ctes(RANK_FROM)) + "SELECT * FROM daily_rank_series"
HISTORICAL_PEAKS_SQL = with_directory(_series_ctes(RANK_FROM)) + "SELECT * FROM historical_peaks"
CORRESPONDENT_STATS_SQL = with_directory(_stats_ctes(AS_OF, RANK_FROM)) + (
    "SELECT * FROM correspondent_stats")
OWED_MAIL_DETAIL_SQL = with_directory(_stats_ctes(AS_OF, RANK_FROM)) + """
SELECT user_id, correspondent_id, correspondent_name, max_mx_trailing90, last_sent,
       last_received, days_owed
FROM correspondent_stats WHERE owed_mail AND days_owed < 180"""
OWED_MAIL_SQL = with_directory(_stats_ctes(AS_OF, RANK_FROM)) + """
SELECT user_id, correspondent_name, last_sent, last_received
FROM correspondent_stats WHERE owed_mail AND days_owed < 180"""
RANK_DROP_SQL = with_directory(_stats_ctes(AS_OF, RANK_FROM)) + "SELECT * FROM rank_drop"
LOST_TOUCH_SQL = with_directory(_stats_ctes(AS_OF, RANK_FROM)) + """
SELECT * FROM rank_drop
WHERE (rank_drop > 0 OR rank_drop IS NULL) AND last_sent_days > 60
ORDER BY rank_drop DESC NULLS LAST, historical_rank"""
TOP_RANKED_SERIES_SQL = with_directory(
    _series_ctes(RANK_FROM), exchanged_since_cte("one_year", one_year_start(AS_OF))) + f"""
SELECT s.* FROM daily_rank_series s
WHERE EXISTS (SELECT 1 FROM one_year_ranked y
              WHERE y.user_id = s.user_id AND y.correspondent_id = s.correspondent_id
                AND y.mx_rank <= {TOP_SERIES_K})
ORDER BY s.user_id, s.dt, s.daily_rank, s.correspondent_id"""
SERIES_BY_CORRESPONDENT_SQL = with_directory(
    _series_ctes(RANK_FROM), exchanged_since_cte("one_year", one_year_start(AS_OF))) + f"""
SELECT s.user_id, s.correspondent_name,
       list({{'dt': s.dt, 'mx_trailing7': s.mx_trailing7}} ORDER BY s.dt) AS points
FROM daily_rank_series s
WHERE EXISTS (SELECT 1 FROM one_year_ranked y
              WHERE y.user_id = s.user_id AND y.correspondent_id = s.correspondent_id
                AND y.mx_rank <= {TOP_SERIES_K})
GROUP BY 1, 2"""
CORRESPONDENT_DAILY_SQL = with_directory(_CHOSEN_CTE, _CORRESPONDENT_DAILY_CTE) + (
    "SELECT * FROM correspondent_daily")
CORRESPONDENT_DAILY_RECEIVED_SQL = with_directory(_CHOSEN_CTE) + """
SELECT user_id, CAST(received AS DATE) AS dt, count(*) AS messages_received
FROM inbound_messages WHERE from_correspondent_name = (SELECT name FROM chosen)
GROUP BY 1, 2"""
CORRESPONDENT_DAILY_SENT_SQL = with_directory(_CHOSEN_CTE) + """
SELECT user_id, CAST(received AS DATE) AS dt, count(*) AS messages_sent
FROM outbound_edges WHERE recipient_correspondent_name = (SELECT name FROM chosen)
GROUP BY 1, 2"""
CORRESPONDENT_WEEKLY_SQL = with_directory(
    _CHOSEN_CTE, _CORRESPONDENT_DAILY_CTE, _bucket_sql("c.year, c.own")) + "SELECT * FROM bucketed"
CORRESPONDENT_MONTHLY_SQL = with_directory(
    _CHOSEN_CTE, _CORRESPONDENT_DAILY_CTE, _bucket_sql("c.year, c.month")) + (
    "SELECT * FROM bucketed")
DIRECTION_SERIES_SQL = with_directory(
    _CHOSEN_CTE, _CORRESPONDENT_DAILY_CTE, _bucket_sql("c.year, c.own")) + """
SELECT user_id, dt, 'received' AS label, messages_received AS message_count FROM bucketed
UNION ALL
SELECT user_id, dt, 'sent' AS label, messages_sent AS message_count FROM bucketed"""
CORRESPONDENT_THREADS_SQL = with_directory(_CHOSEN_CTE) + """
SELECT user_id, substring(min(subject), 1, 95) AS subject,
       max(coalesce(received, date)) AS received, count(*) AS message_count, thread_id
FROM inbound_messages WHERE from_correspondent_name = (SELECT name FROM chosen)
GROUP BY user_id, thread_id
ORDER BY received DESC NULLS FIRST"""
MESSAGES_FROM_CORRESPONDENT_SQL = with_directory(_CHOSEN_CTE) + """
SELECT user_id, thread_id, message_id, received, substring(subject, 1, 95) AS subject
FROM inbound_messages WHERE from_correspondent_name = (SELECT name FROM chosen)
ORDER BY received DESC NULLS FIRST"""
DISTINCT_SENDERS_SQL = with_directory() + (
    "SELECT DISTINCT user_id, email_address FROM sender_name_pairs")
DISTINCT_RECIPIENTS_SQL = with_directory() + (
    "SELECT DISTINCT user_id, email_address FROM recipient_name_pairs")
DISTINCT_NAMES_SQL = with_directory() + "SELECT DISTINCT user_id, correspondent_name FROM best_names"
NORMALIZE_SENDER_NAMES_SQL = f"""
SELECT user_id, message_id, {_rewrite('from_real_name')} AS from_real_name, from_email_address
FROM messages"""
NORMALIZE_RECIPIENT_NAMES_SQL = f"""
SELECT user_id, message_id, {_rewrite('recipient_real_name')} AS recipient_real_name,
       recipient_email_address
FROM recipients"""
RESPONSE_TIMES_SQL = with_directory("""
mail AS (
  SELECT user_id, 'owner' AS replier, from_correspondent_id AS correspondent_id,
         from_correspondent_name AS correspondent_name, message_id, min(coalesce(received, date)) AS sent_at
  FROM inbound_messages GROUP BY 1, 2, 3, 4, 5
  UNION ALL
  SELECT user_id, 'correspondent', recipient_correspondent_id, recipient_correspondent_name, message_id,
         min(coalesce(received, date))
  FROM outbound_edges GROUP BY 1, 2, 3, 4, 5),
waited AS (
  SELECT *, (SELECT min(o.sent_at) FROM mail o
             WHERE o.user_id = m.user_id AND o.correspondent_id = m.correspondent_id
               AND o.replier <> m.replier AND o.sent_at > m.sent_at
               AND epoch_us(o.sent_at) - epoch_us(m.sent_at) < 180 * 86400000000) AS answer
  FROM mail m WHERE sent_at IS NOT NULL)""") + """
SELECT user_id, replier, correspondent_id, correspondent_name, CAST(date_trunc('month', sent_at) AS DATE) AS month,
       count(*) AS messages, count(answer) AS answered, count(answer) / count(*) AS answered_share,
       CAST(sum(epoch_us(answer) - epoch_us(sent_at)) AS DOUBLE) / nullif(count(answer), 0) / 3600000000 AS mean_hours
FROM waited
GROUP BY GROUPING SETS ((1, 2, 3, 4, 5), (1, 2, 3, 4), (1, 2, 5), (1, 2))"""
CONTACT_PERIODS_SQL = with_directory("""
contacts AS (
  SELECT user_id, from_correspondent_id AS correspondent_id, from_correspondent_name AS correspondent_name,
         true AS came, message_id, min(coalesce(received, date)) AS t
  FROM inbound_messages GROUP BY 1, 2, 3, 4, 5
  UNION ALL
  SELECT user_id, recipient_correspondent_id, recipient_correspondent_name, false, message_id,
         min(coalesce(received, date))
  FROM outbound_edges GROUP BY 1, 2, 3, 4, 5),
gaps AS (
  SELECT *, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY user_id, correspondent_id ORDER BY t)) AS gap
  FROM contacts WHERE t IS NOT NULL),
numbered AS (
  SELECT *, 1 + sum(CASE WHEN gap > 60 * 86400000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id, correspondent_id ORDER BY t) AS period
  FROM gaps)""") + """
SELECT user_id, correspondent_id, correspondent_name, CAST(period AS INTEGER) AS period,
       min(t) AS first_contact, max(t) AS last_contact,
       count(*) FILTER (came) AS messages_received, count(*) FILTER (NOT came) AS messages_sent,
       CASE WHEN min(t) FILTER (came) = min(t) FILTER (NOT came) THEN 'both'
            WHEN min(t) FILTER (came) = min(t) THEN 'correspondent' ELSE 'owner' END AS started_by
FROM numbered GROUP BY user_id, correspondent_id, correspondent_name, period"""


def _directory_at(ts: str) -> str:
    """The directory over the facts loaded up to a time."""
    loaded = [f"{t} AS (SELECT * FROM main.{t} WHERE timezone('UTC', created_at) <= TIMESTAMP '{ts}')"
              for t in ("messages", "recipients")]
    return "WITH " + ",\n".join([*loaded, DIRECTORY_CTES.strip()]) + "\nSELECT * FROM directory"


DIRECTORY_CHANGES_SQL = f"""
SELECT l.user_id, l.email_address,
       CASE WHEN e.correspondent_id IS NULL THEN 'added'
            WHEN e.correspondent_name <> l.correspondent_name THEN 'renamed' ELSE 'kept' END AS change,
       e.correspondent_id AS old_correspondent_id, e.correspondent_name AS old_correspondent_name,
       l.correspondent_id, l.correspondent_name
FROM ({_directory_at(AS_OF)}) l
LEFT JOIN ({_directory_at(CHANGES_FROM)}) e USING (user_id, email_address)"""
AWAITED_MAIL_SQL = with_directory() + f"""
SELECT o.user_id, correspondent_id, s.correspondent_name, r.last_received,
       min(coalesce(o.received, o.date)) AS first_unanswered, s.last_sent,
       count(DISTINCT o.message_id) AS unanswered_messages,
       CAST(DATE '{AS_OF}' - CAST(s.last_sent AS DATE) AS INTEGER) AS days_waiting
FROM first_last_sent s
JOIN first_last_received r USING (user_id, correspondent_id)
JOIN outbound_edges o ON o.user_id = s.user_id AND o.recipient_correspondent_id = s.correspondent_id
 AND coalesce(o.received, o.date) > r.last_received
WHERE s.last_sent > r.last_received
GROUP BY ALL"""
ADJACENT_CORRESPONDENTS_SQL = with_directory("""
exchanged AS (
  SELECT user_id, from_correspondent_id AS correspondent_id, from_correspondent_name AS correspondent_name,
         message_id FROM inbound_messages
  UNION
  SELECT user_id, recipient_correspondent_id, recipient_correspondent_name, message_id FROM outbound_edges),
interactions AS (
  SELECT user_id, correspondent_id, count(*) AS interactions FROM exchanged GROUP BY 1, 2)""") + """
SELECT x.user_id, x.correspondent_id, x.correspondent_name, e.recipient_correspondent_id AS adjacent_id,
       e.recipient_correspondent_name AS adjacent_name, count(DISTINCT x.message_id) AS shared_messages,
       i.interactions, count(DISTINCT x.message_id) / i.interactions AS share
FROM exchanged x
JOIN resolved_edges e USING (user_id, message_id)
JOIN owner_ids w ON w.user_id = x.user_id AND e.recipient_correspondent_id <> w.owner_id
JOIN interactions i ON i.user_id = x.user_id AND i.correspondent_id = x.correspondent_id
WHERE e.recipient_type IN ('to', 'cc') AND e.recipient_correspondent_id <> x.correspondent_id
GROUP BY 1, 2, 3, 4, 5, 7"""
CORRESPONDENT_MERGES_SQL = with_directory("""
seen AS (
  SELECT user_id, correspondent_id, correspondent_name AS name FROM directory
  UNION
  SELECT user_id, d.correspondent_id, p.correspondent_name
  FROM directory d JOIN (SELECT * FROM sender_name_pairs UNION ALL SELECT * FROM recipient_name_pairs) p
    USING (user_id, email_address)),
names AS (
  SELECT DISTINCT user_id, correspondent_id, trim(regexp_replace(lower(name), '[ \\t]+', ' ', 'g')) AS name
  FROM seen WHERE trim(regexp_replace(lower(name), '[ \\t]+', ' ', 'g')) LIKE '% %'),
reached AS (
  SELECT user_id, correspondent_id, correspondent_id AS other FROM names
  UNION
  SELECT r.user_id, r.correspondent_id, b.correspondent_id
  FROM reached r JOIN names a ON a.user_id = r.user_id AND a.correspondent_id = r.other
  JOIN names b ON b.user_id = a.user_id AND b.name = a.name)""").replace("WITH ", "WITH RECURSIVE ", 1) + """
SELECT r.user_id, r.correspondent_id, c.correspondent_name, min(r.other) AS group_id, count(*) AS group_size
FROM reached r JOIN correspondent_ids c USING (user_id, correspondent_id)
GROUP BY 1, 2, 3 HAVING count(*) > 1"""
DIRECTORY_REBUILD_SQL = DIRECTORY_SQL
RESULT_JSON_EXPORT_SQL = DAILY_EXCHANGED_SQL


def _key_check(relation: str, source: str, keys: list[str]) -> str:
    cols = ", ".join(keys)
    return f"""
  SELECT user_id, '{relation}' AS relation, 'key:{",".join(keys)}' AS check_name,
         count(*) = count(DISTINCT ({cols})) AS ok
  FROM {source} GROUP BY user_id"""


def _case_check(relation: str, source: str) -> str:
    return f"""
  SELECT user_id, '{relation}' AS relation, 'lower:email_address' AS check_name,
         count(DISTINCT email_address) = count(DISTINCT lower(email_address)) AS ok
  FROM {source} GROUP BY user_id"""


_CHECKS = [
    _key_check("messages", "messages", ["message_id"]),
    _key_check("correspondent_ids", "correspondent_ids", ["correspondent_name"]),
    _key_check("correspondent_ids", "correspondent_ids", ["correspondent_id"]),
    _key_check("sender_name_pairs", "sender_name_pairs", ["email_address", "correspondent_name"]),
    _key_check("recipient_only_addresses", "recipient_only_addresses", ["email_address"]),
    _key_check("owner_recipients", "owner_recipients", ["email_address"]),
    _key_check("all_name_pairs", "all_name_pairs", ["email_address", "correspondent_name"]),
    _key_check("best_names", "best_names", ["email_address"]),
    _key_check("directory_rebuild", "directory", ["email_address"]),
    _key_check("stored_emails", "directory", ["email_address"]),
    _case_check("recipient_only_name_pairs", "recipient_only_name_pairs"),
    _case_check("owner_recipients", "owner_recipients"),
    _case_check("all_name_pairs", "all_name_pairs"),
    _case_check("best_names", "best_names"),
    _case_check("directory_rebuild", "directory"),
    _case_check("stored_emails", "directory"),
]

INVARIANT_REPORT_SQL = with_directory("checks AS (" + "\n  UNION ALL".join(_CHECKS) + ")") + """
SELECT t.user_id, c.relation, c.check_name, coalesce(k.ok, true) AS ok
FROM (SELECT DISTINCT user_id FROM messages) t
CROSS JOIN (SELECT DISTINCT relation, check_name FROM checks) c
LEFT JOIN checks k
  ON k.user_id = t.user_id AND k.relation = c.relation AND k.check_name = c.check_name"""
