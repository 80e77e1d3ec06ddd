"""Reference SQL (DuckDB dialect) of the metric-log and feed queries.

Reads ``feed_landing`` and ``metric_log`` as views.  Payload validity is
stated with DuckDB's JSON functions, independently of the Spark parser.
"""

SCAN_METRIC_LOG = r"""
SELECT CAST(try_strptime(week_start_date, '%Y-%m-%d') AS DATE) AS week_start_date, source, metric_name,
       TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS value
FROM metric_log
WHERE regexp_full_match(week_start_date, '\d{4}-\d{2}-\d{2}')
  AND try_strptime(week_start_date, '%Y-%m-%d') IS NOT NULL
  AND source IS NOT NULL AND length(source) > 0
  AND metric_name IS NOT NULL AND length(metric_name) > 0
  AND regexp_full_match(value, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
  AND isfinite(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE))
"""

LOGGED_SOURCES = f"""
SELECT week_start_date, source, count(*) AS n_metrics FROM ({SCAN_METRIC_LOG}) GROUP BY ALL
"""

PENDING_SOURCES = f"""
WITH logged AS ({LOGGED_SOURCES}),
k AS (SELECT CAST(date_trunc('week', week_start_date) AS DATE) AS week_start_date, source,
             count(*) AS n_landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
      FROM feed_landing GROUP BY ALL)
SELECT k.* FROM k ANTI JOIN logged USING (week_start_date, source)
"""

# Every landing with its good flag, element count and reduced values:
# mean score and popularity (events), mean interest (points), summed views (items).
_LANDINGS = """
landings AS (
  SELECT CAST(date_trunc('week', week_start_date) AS DATE) AS wk, source, landed_at, fetch_status, payload,
         CASE source WHEN 'seatgeek' THEN 'events' WHEN 'google_trends' THEN 'points' ELSE 'items' END AS field,
         fetch_status = 'ok' AND COALESCE(json_valid(payload), FALSE) AS parsable,
         CASE WHEN fetch_status = 'ok' AND COALESCE(json_valid(payload), FALSE) THEN payload END AS doc,
         row_number() OVER () AS landing_id
  FROM feed_landing),
shaped AS (
  SELECT *,
    CASE WHEN json_type(doc) = 'OBJECT' THEN json_type(doc, '$.' || field) END AS kind,
    COALESCE(json_type(doc) = 'OBJECT', FALSE) AS is_object
  FROM landings),
elements AS (
  SELECT landing_id, unnest(CAST(json_extract(doc, '$.' || field) AS JSON[])) AS e
  FROM shaped WHERE is_object AND kind = 'ARRAY'),
per_landing AS (
  SELECT landing_id, count(*) AS n,
    bool_and(COALESCE(json_type(e, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             AND json_type(e, '$.popularity') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), FALSE)) AS events_ok,
    bool_and(COALESCE(json_type(e, '$.interest') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), FALSE)) AS points_ok,
    bool_and(COALESCE(json_type(e, '$.views') IN ('BIGINT', 'UBIGINT'), FALSE)) AS items_ok,
    avg(CAST(json_extract(e, '$.score') AS DOUBLE)) AS mean_score,
    avg(CAST(json_extract(e, '$.popularity') AS DOUBLE)) AS mean_popularity,
    avg(CAST(json_extract(e, '$.interest') AS DOUBLE)) AS mean_interest,
    sum(CAST(json_extract(e, '$.views') AS BIGINT)) AS total_views
  FROM elements GROUP BY landing_id),
judged AS (
  SELECT s.wk, s.source, s.landed_at, s.fetch_status, s.payload, COALESCE(p.n, 0) AS n,
    COALESCE(s.is_object AND CASE s.source
      WHEN 'seatgeek' THEN (s.kind = 'ARRAY' AND COALESCE(p.events_ok, TRUE)) OR s.kind IS NULL
      WHEN 'google_trends' THEN s.kind = 'ARRAY' AND p.n > 0 AND p.points_ok
      ELSE (s.kind = 'ARRAY' AND COALESCE(p.items_ok, TRUE)) OR s.kind IS NULL END, FALSE) AS good,
    p.mean_score, p.mean_popularity, p.mean_interest, COALESCE(p.total_views, 0) AS total_views
  FROM shaped s LEFT JOIN per_landing p USING (landing_id)),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wk, source ORDER BY landed_at, payload) AS pick
    FROM judged WHERE good AND (source <> 'seatgeek' OR n > 0)) WHERE pick = 1)
"""

EVENT_DEMAND_WEEKLY = "WITH" + _LANDINGS + """
SELECT wk AS week_start_date, mean_score AS avg_event_score, mean_popularity AS avg_event_popularity
FROM chosen WHERE source = 'seatgeek'
"""

SEARCH_INTEREST_WEEKLY = "WITH" + _LANDINGS + """
SELECT wk AS week_start_date, CAST(trunc(mean_interest) AS DOUBLE) AS search_interest_score
FROM chosen WHERE source = 'google_trends'
"""

PAGEVIEWS_WEEKLY = "WITH" + _LANDINGS + """
SELECT wk AS week_start_date, CAST(total_views AS BIGINT) AS pageview_count
FROM chosen WHERE source = 'wikipedia_pageviews'
"""

_METRICS = """,
metrics AS (
  SELECT wk AS week_start_date, source, 'avg_event_popularity' AS metric_name, mean_popularity AS value
  FROM chosen WHERE source = 'seatgeek'
  UNION ALL SELECT wk, source, 'avg_event_score', mean_score FROM chosen WHERE source = 'seatgeek'
  UNION ALL SELECT wk, source, 'search_interest_score', CAST(trunc(mean_interest) AS DOUBLE)
  FROM chosen WHERE source = 'google_trends'
  UNION ALL SELECT wk, source, 'pageview_count', CAST(total_views AS DOUBLE)
  FROM chosen WHERE source = 'wikipedia_pageviews')
"""

NEW_METRIC_ROWS = "WITH" + _LANDINGS + _METRICS + f""",
logged AS ({LOGGED_SOURCES})
SELECT m.* FROM metrics m ANTI JOIN logged USING (week_start_date, source)
"""

INGEST_STATUS = "WITH" + _LANDINGS + _METRICS + f""",
logged AS ({LOGGED_SOURCES}),
keys AS (SELECT wk AS week_start_date, source, bool_and(fetch_status = 'no_credentials') AS no_credentials,
                bool_or(good) AS has_good
         FROM judged GROUP BY ALL),
written AS (SELECT week_start_date, source, count(*) AS n FROM metrics GROUP BY ALL)
SELECT k.week_start_date, k.source,
  CASE WHEN l.source IS NOT NULL THEN 'skipped' WHEN k.has_good THEN 'pulled'
       WHEN k.no_credentials THEN 'skipped' ELSE 'failed' END AS status,
  CASE WHEN l.source IS NULL AND k.has_good THEN COALESCE(w.n, 0) ELSE 0 END AS rows_written
FROM keys k LEFT JOIN logged l USING (week_start_date, source) LEFT JOIN written w USING (week_start_date, source)
"""

EXTERNAL_METRICS_WIDE = f"""
WITH m AS ({SCAN_METRIC_LOG}),
one AS (SELECT week_start_date, metric_name, CASE WHEN min(value) = max(value) THEN min(value) END AS v
        FROM m GROUP BY ALL)
SELECT w.week_start_date,
  (SELECT v FROM one WHERE one.week_start_date = w.week_start_date AND metric_name = 'avg_event_score') AS avg_event_score,
  (SELECT v FROM one WHERE one.week_start_date = w.week_start_date AND metric_name = 'avg_event_popularity') AS avg_event_popularity,
  (SELECT v FROM one WHERE one.week_start_date = w.week_start_date AND metric_name = 'search_interest_score') AS search_interest_score,
  (SELECT v FROM one WHERE one.week_start_date = w.week_start_date AND metric_name = 'pageview_count') AS pageview_count
FROM (SELECT DISTINCT week_start_date FROM m) w
"""

ISO_WEEK_START = """
SELECT source, landed_at, week_start_date AS labelled_date,
       CAST(date_trunc('week', week_start_date) AS DATE) AS week_start_date
FROM feed_landing
"""

COMPLETED_WEEK_RANGE = """
SELECT source, landed_at,
  CAST(date_trunc('week', CAST(landed_at AS DATE)) AS DATE) - 7 AS week_start_date,
  strftime(CAST(date_trunc('week', CAST(landed_at AS DATE)) AS DATE) - 7, '%Y%m%d') AS start_yyyymmdd,
  strftime(CAST(date_trunc('week', CAST(landed_at AS DATE)) AS DATE) - 1, '%Y%m%d') AS end_yyyymmdd
FROM feed_landing
"""

NORMALIZE_METRICS = "WITH" + _LANDINGS + _METRICS + """
SELECT * FROM metrics
"""
