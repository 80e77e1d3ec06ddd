"""Reference SQL (DuckDB dialect) of the scoring queries, stated row by row.

Each constant reads the tables ``members``, ``signals`` and ``snapshots`` as
views and states what the matching Spark job returns in the plainest SQL:
window functions over whole weeks instead of the distributed two-level ranks.
Tests run both and compare.
"""

# Valid signal rows (week at least 1, NaN as NULL), the last week, and every
# row expanded into the target weeks of its six-week trailing window.
_WINDOW_ROWS = """
valid AS (
  SELECT fan_id, week,
         CASE WHEN isnan(attendance_signal) THEN NULL ELSE attendance_signal END AS a,
         CASE WHEN isnan(digital_signal) THEN NULL ELSE digital_signal END AS d,
         CASE WHEN isnan(purchase_signal) THEN NULL ELSE purchase_signal END AS p
  FROM {signals} WHERE week >= 1),
top AS (SELECT max(week) AS last_week FROM valid),
expanded AS (
  SELECT fan_id, week AS src, a, d, p,
         unnest(range(week, least(week + {window} - 1, last_week) + 1)) AS target
  FROM valid, top),
weighted AS (
  SELECT fan_id, CAST(target AS INTEGER) AS week,
         src - greatest(1, target - {window} + 1) + 1 AS w, a, d, p
  FROM expanded)
"""

_MEANS = """
means AS (
  SELECT fan_id, week,
    CASE WHEN count(*) FILTER (WHERE a IS NULL) > 0 THEN NULL ELSE sum(w * a) / sum(w) END AS am,
    CASE WHEN count(*) FILTER (WHERE d IS NULL) > 0 THEN NULL ELSE sum(w * d) / sum(w) END AS dm,
    CASE WHEN count(*) FILTER (WHERE p IS NULL) > 0 THEN NULL ELSE sum(w * p) / sum(w) END AS pm
  FROM weighted GROUP BY fan_id, week)
"""

# r2 = twice the average rank: 2 (rank - 1) + (number of equal values) + 1.
_RANKS = """
ranks AS (
  SELECT fan_id, week, am, dm, pm,
    2 * (rank() OVER (PARTITION BY week ORDER BY am) - 1) + count(*) OVER (PARTITION BY week, am) + 1 AS ra,
    2 * (rank() OVER (PARTITION BY week ORDER BY dm) - 1) + count(*) OVER (PARTITION BY week, dm) + 1 AS rd,
    2 * (rank() OVER (PARTITION BY week ORDER BY pm) - 1) + count(*) OVER (PARTITION BY week, pm) + 1 AS rp,
    count(am) OVER (PARTITION BY week) AS na,
    count(dm) OVER (PARTITION BY week) AS nd,
    count(pm) OVER (PARTITION BY week) AS np
  FROM means)
"""

# 0.4 / 0.3 / 0.3 of the three percentiles 50 r / n, over one whole denominator, so
# that equal scores are equal doubles.
_SCORES = """
scores AS (
  SELECT fan_id, week,
    CASE WHEN am IS NULL OR dm IS NULL OR pm IS NULL THEN NULL
         ELSE (5 * (4 * ra * nd * np + 3 * rd * na * np + 3 * rp * na * nd))::DOUBLE
              / (na * nd * np)::DOUBLE END AS engagement_score
  FROM ranks),
tiered AS (
  SELECT fan_id, week, engagement_score,
    CASE WHEN engagement_score IS NULL THEN NULL
         WHEN engagement_score <= 25 THEN 'Dormant' WHEN engagement_score <= 50 THEN 'Cooling'
         WHEN engagement_score <= 75 THEN 'Engaged' ELSE 'Super Fan' END AS tier
  FROM scores)
"""

# At risk: scores of weeks t-3..t present, non-NULL and strictly falling, and
# the score at or below the week's interpolated 25th percentile.
_FLAGS = """
thresholds AS (
  SELECT week, quantile_cont(engagement_score, {q} / 100.0) AS threshold
  FROM {src} GROUP BY week),
lagged AS (
  SELECT s.*,
    lag(week, 1) OVER w AS w1, lag(week, 2) OVER w AS w2, lag(week, 3) OVER w AS w3,
    lag(engagement_score, 1) OVER w AS s1, lag(engagement_score, 2) OVER w AS s2,
    lag(engagement_score, 3) OVER w AS s3
  FROM {src} s WINDOW w AS (PARTITION BY fan_id ORDER BY week)),
flagged AS (
  SELECT l.*, COALESCE(
    engagement_score IS NOT NULL AND w3 = week - 3 AND w2 = week - 2 AND w1 = week - 1
    AND s3 IS NOT NULL AND s2 IS NOT NULL AND s1 IS NOT NULL
    AND s2 < s3 AND s1 < s2 AND engagement_score < s1
    AND engagement_score <= t.threshold, FALSE) AS at_risk
  FROM lagged l LEFT JOIN thresholds t USING (week))
"""

TRAILING_WINDOW_ROWS = """
WITH top AS (SELECT max(week) AS last_week FROM signals WHERE week >= 1),
rows AS (
  SELECT fan_id, week AS src, attendance_signal, digital_signal, purchase_signal,
         unnest(range(week, least(week + 5, last_week) + 1)) AS target
  FROM signals, top WHERE week >= 1)
SELECT fan_id, CAST(target AS INTEGER) AS week, src AS source_week,
       CAST(src - greatest(1, target - 5) + 1 AS INTEGER) AS weight,
       attendance_signal, digital_signal, purchase_signal
FROM rows
"""

RECENCY_WEIGHTED_AVG = "WITH" + _WINDOW_ROWS.format(window=6, signals="signals") + "," + _MEANS + """
SELECT fan_id, week, am AS attendance_mean, dm AS digital_mean, pm AS purchase_mean FROM means
"""

PERCENTILE_RANKS = "WITH" + _WINDOW_ROWS.format(window=6, signals="signals") + "," + _MEANS + "," + _RANKS + """
SELECT fan_id, week,
  CASE WHEN am IS NULL THEN NULL ELSE 50.0::DOUBLE * ra / na END AS attendance_pct,
  CASE WHEN dm IS NULL THEN NULL ELSE 50.0::DOUBLE * rd / nd END AS digital_pct,
  CASE WHEN pm IS NULL THEN NULL ELSE 50.0::DOUBLE * rp / np END AS purchase_pct
FROM ranks
"""

ENGAGEMENT_SCORES = ("WITH" + _WINDOW_ROWS.format(window=6, signals="signals") + "," + _MEANS + "," + _RANKS + ","
                     + _SCORES + "SELECT fan_id, week, engagement_score, tier FROM tiered")

SEASON_SNAPSHOTS = ("WITH" + _WINDOW_ROWS.format(window=6, signals="signals") + "," + _MEANS + "," + _RANKS + ","
                    + _SCORES + "," + _FLAGS.format(q=25, src="tiered")
                    + "SELECT fan_id, week, engagement_score, tier, at_risk FROM flagged")

SEASON_SNAPSHOTS_LAST_WEEK = SEASON_SNAPSHOTS + " WHERE week = (SELECT max(week) FROM signals WHERE week >= 1)"

CHURN_FLAGS = ("WITH src AS (SELECT fan_id, week, engagement_score FROM snapshots),"
               + _FLAGS.format(q=25, src="src") + "SELECT fan_id, week, at_risk FROM flagged")

DECLINE_STREAK = """
WITH lagged AS (
  SELECT fan_id, week, engagement_score AS s0,
    lag(week, 1) OVER w AS w1, lag(week, 2) OVER w AS w2, lag(week, 3) OVER w AS w3,
    lag(engagement_score, 1) OVER w AS s1, lag(engagement_score, 2) OVER w AS s2,
    lag(engagement_score, 3) OVER w AS s3
  FROM snapshots WINDOW w AS (PARTITION BY fan_id ORDER BY week))
SELECT fan_id, week, COALESCE(s0 IS NOT NULL AND s1 IS NOT NULL AND s2 IS NOT NULL
  AND s3 IS NOT NULL AND w1 = week - 1 AND w2 = week - 2 AND w3 = week - 3
  AND s0 < s1 AND s1 < s2 AND s2 < s3, FALSE) AS declining
FROM lagged
"""

RISK_THRESHOLD = """
SELECT week, quantile_cont(engagement_score, 0.25) AS risk_threshold,
       count(engagement_score) AS n_scored
FROM snapshots GROUP BY week
"""

SIGNAL_QUARANTINE = """
SELECT fan_id, week, attendance_signal, digital_signal, purchase_signal, received_at,
       CASE WHEN week IS NULL THEN 'missing_week' ELSE 'bad_week' END AS reason
FROM signals WHERE week IS NULL OR week < 1
"""

# The planted decline: signals of cohort members scaled by 0.85 per week from
# their decline start week on.
INJECT_DECLINE = """
WITH starts AS (
  SELECT DISTINCT fan_id, decline_start_week AS start FROM members
  WHERE is_planted_churn = 1 AND decline_start_week IS NOT NULL)
SELECT s.fan_id, s.week,
  CASE WHEN s.week >= 1 AND s.week >= st.start THEN s.attendance_signal * pow(0.85, s.week - st.start + 1) ELSE s.attendance_signal END AS attendance_signal,
  CASE WHEN s.week >= 1 AND s.week >= st.start THEN s.digital_signal * pow(0.85, s.week - st.start + 1) ELSE s.digital_signal END AS digital_signal,
  CASE WHEN s.week >= 1 AND s.week >= st.start THEN s.purchase_signal * pow(0.85, s.week - st.start + 1) ELSE s.purchase_signal END AS purchase_signal,
  s.received_at
FROM signals s LEFT JOIN starts st ON s.fan_id = st.fan_id
"""


def _streak_cte(k: int, src: str, q: float) -> str:
    """At-risk flags for streak length k and percentile q over the rows of ``src``."""
    lags = ", ".join(f"lag(week, {i}) OVER w AS w{i}, lag(engagement_score, {i}) OVER w AS s{i}"
                     for i in range(1, k + 1)) or "NULL AS unused"
    conds = ["engagement_score IS NOT NULL"]
    for i in range(1, k + 1):
        prev = "engagement_score" if i == 1 else f"s{i - 1}"
        conds += [f"w{i} = week - {i}", f"s{i} IS NOT NULL", f"{prev} < s{i}"]
    return f"""
thresholds AS (
  SELECT week, quantile_cont(engagement_score, {q} / 100.0) AS threshold FROM {src} GROUP BY week),
lagged AS (SELECT s.*, {lags} FROM {src} s WINDOW w AS (PARTITION BY fan_id ORDER BY week)),
flagged AS (
  SELECT l.fan_id, l.week, COALESCE({" AND ".join(conds)} AND engagement_score <= t.threshold, FALSE) AS at_risk
  FROM lagged l LEFT JOIN thresholds t USING (week))
"""


def _detection(flags: str) -> str:
    """Weekly detection metrics of a flag table against the labelled cohort."""
    return f"""
dim AS (SELECT DISTINCT fan_id, is_planted_churn = 1 AS planted, decline_start_week FROM members),
labelled AS (
  SELECT f.week, f.at_risk,
    COALESCE(d.planted AND d.decline_start_week IS NOT NULL AND f.week >= d.decline_start_week, FALSE) AS truth
  FROM {flags} f JOIN dim d USING (fan_id)),
counts AS (
  SELECT week, count(*) FILTER (WHERE at_risk AND truth) AS tp, count(*) FILTER (WHERE at_risk AND NOT truth) AS fp,
         count(*) FILTER (WHERE NOT at_risk AND truth) AS fn
  FROM labelled GROUP BY week),
ratios AS (
  SELECT week, tp + fp AS n_flagged, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END::DOUBLE AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END::DOUBLE AS recall
  FROM counts)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END::DOUBLE AS f1
FROM ratios
"""


def _season(window: int, k: int, q: float, signals: str) -> str:
    return ("WITH" + _WINDOW_ROWS.format(window=window, signals=signals) + "," + _MEANS + ","
            + _RANKS + "," + _SCORES + "," + _streak_cte(k, "tiered", q))


_INJECTED = "(" + INJECT_DECLINE + ")"

INJECTED_DECLINE_BACKTEST = (_season(6, 3, 25.0, _INJECTED) + ", "
                             + _detection("flagged").lstrip())

# Gated rows in unbroken weekly runs; an episode is the part of a run from its first flag on.
RISK_EPISODES = SEASON_SNAPSHOTS.rsplit("SELECT fan_id", 1)[0] + """, low AS (
  SELECT f.fan_id, f.week, f.at_risk, f.week - row_number() OVER (PARTITION BY f.fan_id ORDER BY f.week) AS run
  FROM flagged f JOIN thresholds t USING (week) WHERE f.engagement_score <= t.threshold)
SELECT fan_id, min(week) FILTER (WHERE at_risk) AS first_week, max(week) AS last_week,
       count(*) FILTER (WHERE at_risk) AS n_flagged, max(week) = (SELECT max(week) FROM signals) AS is_open
FROM low GROUP BY fan_id, run HAVING count(*) FILTER (WHERE at_risk) > 0
"""

SCORER_COMPARISON = "WITH scored AS (" + SEASON_SNAPSHOTS + """)
SELECT week, CASE WHEN o.fan_id IS NULL THEN 'absent' ELSE o.tier END AS stored_tier,
       CASE WHEN n.fan_id IS NULL THEN 'absent' ELSE n.tier END AS new_tier, count(*) AS n_members,
       count(*) FILTER (WHERE COALESCE(n.at_risk, FALSE) AND COALESCE(o.at_risk, 0) <> 1) AS flags_added,
       count(*) FILTER (WHERE NOT COALESCE(n.at_risk, FALSE) AND o.at_risk = 1) AS flags_removed
FROM snapshots o FULL JOIN scored n USING (fan_id, week) GROUP BY ALL
"""

# The season is scored once per week from what had arrived two weeks after its start.
SNAPSHOT_REVISIONS = "WITH published AS (" + "\nUNION ALL\n".join(
    "SELECT * FROM (" + SEASON_SNAPSHOTS.replace("FROM signals WHERE", f"""FROM signals WHERE received_at < (
      SELECT week_start_date + 14 FROM season_calendar WHERE week = {t}) AND""") + f") WHERE week = {t}"
    for t in range(1, 21)) + "), final AS (" + SEASON_SNAPSHOTS + """)
SELECT week, count(p.fan_id) AS n_published, count(f.fan_id) AS n_final,
       count(*) FILTER (WHERE p.fan_id IS NOT NULL AND f.fan_id IS NOT NULL
                        AND p.tier IS DISTINCT FROM f.tier) AS tiers_changed,
       count(*) FILTER (WHERE COALESCE(f.at_risk, FALSE) AND NOT COALESCE(p.at_risk, FALSE)) AS flags_added,
       count(*) FILTER (WHERE COALESCE(p.at_risk, FALSE) AND NOT COALESCE(f.at_risk, FALSE)) AS flags_removed
FROM published p FULL JOIN final f USING (fan_id, week)
WHERE week IN (SELECT week FROM season_calendar) GROUP BY week HAVING count(f.fan_id) > 0
"""

# One block per (window, streak length, percentile) of the default grid.
RULE_PARAMETER_SWEEP = "\nUNION ALL\n".join(
    f"SELECT CAST({w} AS INTEGER) AS window, CAST({k} AS INTEGER) AS decline_weeks, "
    f"CAST({q} AS DOUBLE) AS risk_percentile, * FROM ("
    + _season(w, k, q, "signals") + ", " + _detection("flagged").lstrip() + ")"
    for w in (4, 6, 8) for k in (2, 3, 4) for q in (20.0, 25.0, 30.0))
