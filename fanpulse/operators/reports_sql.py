"""Reference SQL (DuckDB dialect) of the reporting, validation and value queries.

Each constant reads ``members``, ``signals`` and ``snapshots`` as views and
states the result of the Spark job of the same name.
"""

# Members once per fan_id (repeated rows are copies), typed.
_DIM = """
dim AS (SELECT DISTINCT fan_id, tenure_years, plan_tier, baseline_engagement,
               is_planted_churn = 1 AS is_planted_churn, decline_start_week FROM members)
"""

MEMBER_DIMENSION = """
SELECT DISTINCT fan_id, tenure_years, lower(regexp_replace(plan_tier, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS plan_tier, baseline_engagement,
       is_planted_churn = 1 AS is_planted_churn, decline_start_week
FROM members
"""

TYPED_SNAPSHOTS = """
SELECT fan_id, week, engagement_score, tier, at_risk = 1 AS at_risk FROM snapshots
"""

LATEST_WEEK_ROWS = TYPED_SNAPSHOTS + " WHERE week = (SELECT max(week) FROM snapshots)"

SCORE_TREND = """
SELECT fan_id, week, engagement_score,
       engagement_score - lag(engagement_score) OVER (PARTITION BY fan_id ORDER BY week) AS score_delta
FROM snapshots
"""

ENRICHED_SNAPSHOTS = "WITH" + _DIM + """
SELECT s.fan_id, s.week, s.engagement_score, s.tier, s.at_risk = 1 AS at_risk,
       lower(regexp_replace(d.plan_tier, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS plan_tier, d.tenure_years, d.is_planted_churn, d.decline_start_week
FROM snapshots s JOIN dim d USING (fan_id)
"""

ENGAGEMENT_BY_PLAN = "WITH" + _DIM + """
SELECT s.week, lower(regexp_replace(d.plan_tier, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS plan_tier, avg(s.engagement_score) AS avg_engagement_score,
       count(*) AS n_fans
FROM snapshots s JOIN dim d USING (fan_id)
GROUP BY s.week, lower(regexp_replace(d.plan_tier, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
"""

# Placeholder lifetime value: plan value x years by tier x 0.5 when at risk.
_CLV = """
CASE lower(regexp_replace(d.plan_tier, '^[[:space:]]+|[[:space:]]+$', '', 'g')) WHEN 'standard' THEN 2000.0 WHEN 'premium' THEN 6000.0
     WHEN 'club' THEN 15000.0 END::DOUBLE
* CASE s.tier WHEN 'Dormant' THEN 0.5 WHEN 'Cooling' THEN 2.0 WHEN 'Engaged' THEN 5.0
     WHEN 'Super Fan' THEN 8.0 END::DOUBLE
* CASE WHEN s.at_risk = 1 THEN 0.5 ELSE 1.0 END::DOUBLE
"""

MEMBER_LIFETIME_VALUE = "WITH" + _DIM + f"""
SELECT s.fan_id, s.week, lower(regexp_replace(d.plan_tier, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS plan_tier, s.tier, s.at_risk = 1 AS at_risk,
       {_CLV} AS clv
FROM snapshots s JOIN dim d USING (fan_id)
"""

VALUE_AT_RISK = f"""
WITH v AS ({MEMBER_LIFETIME_VALUE})
SELECT week, COALESCE(sum(clv), 0.0) AS total_clv,
       COALESCE(sum(clv) FILTER (WHERE at_risk), 0.0) AS at_risk_clv, count(clv) AS n_valued
FROM v GROUP BY ROLLUP (week)
"""

AT_RISK_CURRENT = "WITH" + _DIM + f"""
SELECT CAST(row_number() OVER (ORDER BY s.engagement_score ASC NULLS LAST, s.fan_id) AS INTEGER) AS position,
       s.fan_id, s.engagement_score, s.tier, {_CLV} AS clv
FROM snapshots s LEFT JOIN dim d USING (fan_id)
WHERE s.week = (SELECT max(week) FROM snapshots) AND s.at_risk = 1
"""

TIER_DISTRIBUTION = """
WITH c AS (SELECT tier, count(*) AS n_members FROM snapshots
           WHERE week = (SELECT max(week) FROM snapshots) GROUP BY tier)
SELECT CAST(row_number() OVER (ORDER BY n_members DESC, tier ASC NULLS LAST) AS INTEGER) AS position,
       tier, n_members FROM c
"""

SCORE_HISTOGRAM = """
WITH x AS (SELECT engagement_score AS v FROM snapshots
           WHERE week = (SELECT max(week) FROM snapshots) AND engagement_score IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM x),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(20, 1 + CAST(floor(20 * (v - lo) / (hi - lo)) AS INTEGER)) END AS bin
           FROM x, b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 20.0 AS bin_start, lo + bins.bin * (hi - lo) / 20.0 AS bin_end,
       COALESCE(counts.n, 0) AS n_scores
FROM bins CROSS JOIN b LEFT JOIN counts USING (bin)
WHERE b.lo IS NOT NULL
"""

DASHBOARD_COUNTS = """
SELECT week, count(*) FILTER (WHERE at_risk = 1) AS at_risk_count,
       count(*) FILTER (WHERE tier = 'Super Fan') AS super_fan_count,
       count(*) FILTER (WHERE tier = 'Engaged') AS engaged_count,
       count(*) FILTER (WHERE tier = 'Cooling') AS cooling_count,
       count(*) FILTER (WHERE tier = 'Dormant') AS dormant_count
FROM snapshots GROUP BY ROLLUP (week)
"""

TOP_SCORE_DROPS = f"""
WITH t AS ({SCORE_TREND})
SELECT CAST(row_number() OVER (ORDER BY score_delta, fan_id, week) AS INTEGER) AS position,
       fan_id, week, engagement_score, score_delta
FROM t WHERE score_delta < 0 ORDER BY score_delta, fan_id, week LIMIT 20
"""

MEMBER_DRILLDOWN = "WITH" + _DIM + f""",
t AS ({SCORE_TREND})
SELECT t.fan_id, t.week, t.engagement_score, t.score_delta, s.tier, s.at_risk = 1 AS at_risk,
       COALESCE(d.is_planted_churn, FALSE) AS in_cohort
FROM t JOIN snapshots s USING (fan_id, week) LEFT JOIN dim d USING (fan_id)
WHERE t.fan_id IN (SELECT fan_id FROM members WHERE is_planted_churn = 1)
"""

POPULATION_SUMMARY = """
SELECT (SELECT count(DISTINCT fan_id) FROM members) AS n_members,
       (SELECT count(DISTINCT fan_id) FROM members WHERE is_planted_churn = 1) AS n_cohort,
       (SELECT count(DISTINCT fan_id) FROM snapshots) AS n_scored_members,
       (SELECT count(DISTINCT week) FROM snapshots) AS n_weeks,
       (SELECT count(*) FROM snapshots) AS n_snapshot_rows,
       (SELECT count(*) FROM signals) AS n_signal_rows
"""

COHORT_SIGNAL_TREND = """
WITH c AS (SELECT DISTINCT fan_id FROM members WHERE is_planted_churn = 1),
r AS (SELECT s.week, CASE WHEN isnan(s.attendance_signal) THEN NULL ELSE s.attendance_signal END AS a,
             c.fan_id IS NOT NULL AS planted
      FROM signals s LEFT JOIN c USING (fan_id) WHERE s.week >= 1)
SELECT week, avg(a) FILTER (WHERE planted) AS planted_churn,
       avg(a) FILTER (WHERE NOT planted) AS everyone_else
FROM r GROUP BY week
"""

COHORT_MOMENTUM = f"""
WITH t AS ({SCORE_TREND}),
c AS (SELECT DISTINCT fan_id FROM members WHERE is_planted_churn = 1),
w AS (SELECT DISTINCT week FROM snapshots),
agg AS (SELECT week, avg(score_delta) AS mean_delta, count(*) FILTER (WHERE score_delta < 0) AS n_falling,
               count(score_delta) AS n_deltas
        FROM t WHERE fan_id IN (SELECT fan_id FROM c) GROUP BY week)
SELECT w.week, agg.mean_delta, COALESCE(agg.n_falling, 0) AS n_falling, COALESCE(agg.n_deltas, 0) AS n_deltas
FROM w LEFT JOIN agg USING (week)
"""

KEY_VIOLATIONS = """
SELECT 'members' AS table_name, 'duplicate_key' AS violation, fan_id, CAST(NULL AS INTEGER) AS week,
       count(*) AS n_rows
FROM members GROUP BY fan_id HAVING count(*) > 1
UNION ALL
SELECT 'snapshots', 'duplicate_key', fan_id, week, count(*) FROM snapshots
GROUP BY fan_id, week HAVING count(*) > 1
UNION ALL
SELECT 'snapshots', 'orphan', fan_id, week, count(*) FROM snapshots
WHERE fan_id NOT IN (SELECT fan_id FROM members) GROUP BY fan_id, week
UNION ALL
SELECT 'signals', 'orphan', fan_id, CAST(NULL AS INTEGER), count(*) FROM signals
WHERE fan_id NOT IN (SELECT fan_id FROM members) GROUP BY fan_id
"""

# Truth: cohort member whose decline has started; flagged: at_risk.
GROUND_TRUTH_LABELS = "WITH" + _DIM + """
SELECT s.fan_id, s.week,
       COALESCE(d.is_planted_churn AND d.decline_start_week IS NOT NULL AND s.week >= d.decline_start_week,
                FALSE) AS is_churning,
       s.at_risk = 1 AS at_risk
FROM snapshots s JOIN dim d USING (fan_id)
"""

CONFUSION_COUNTS = f"""
WITH g AS ({GROUND_TRUTH_LABELS})
SELECT week, count(*) FILTER (WHERE at_risk AND is_churning) AS true_positives,
       count(*) FILTER (WHERE at_risk AND NOT is_churning) AS false_positives,
       count(*) FILTER (WHERE NOT at_risk AND is_churning) AS false_negatives,
       count(*) FILTER (WHERE NOT at_risk AND NOT is_churning) AS true_negatives
FROM g GROUP BY week
"""

DETECTION_METRICS = f"""
WITH c AS ({CONFUSION_COUNTS}),
r AS (SELECT week, true_positives + false_positives AS n_flagged, true_positives, false_positives,
             false_negatives,
             CASE WHEN true_positives + false_positives = 0 THEN 0.0
                  ELSE true_positives / (true_positives + false_positives) END::DOUBLE AS precision,
             CASE WHEN true_positives + false_negatives = 0 THEN 0.0
                  ELSE true_positives / (true_positives + false_negatives) END::DOUBLE AS recall
      FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
               ELSE 2 * precision * recall / (precision + recall) END::DOUBLE AS f1
FROM r
"""

DASHBOARD_DETECTION = "WITH" + _DIM + """,
c AS (SELECT s.week, count(*) FILTER (WHERE s.at_risk = 1 AND d.is_planted_churn) AS true_positives,
             count(*) FILTER (WHERE s.at_risk = 1 AND NOT d.is_planted_churn) AS false_positives,
             count(*) FILTER (WHERE s.at_risk = 0 AND d.is_planted_churn) AS false_negatives
      FROM snapshots s JOIN dim d USING (fan_id) GROUP BY ROLLUP (s.week)),
r AS (SELECT *, CASE WHEN true_positives + false_positives = 0 THEN NULL
                     ELSE true_positives / (true_positives + false_positives) END::DOUBLE AS precision,
                CASE WHEN true_positives + false_negatives = 0 THEN NULL
                     ELSE true_positives / (true_positives + false_negatives) END::DOUBLE AS recall
      FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN NULL
               ELSE 2 * precision * recall / (precision + recall) END::DOUBLE AS f1
FROM r
"""

BEST_DETECTION_WEEKS = f"""
WITH m AS ({DETECTION_METRICS})
SELECT 'f1' AS measure, week, f1 AS value FROM m WHERE f1 = (SELECT max(f1) FROM m)
UNION ALL
SELECT 'recall', week, recall FROM m WHERE recall = (SELECT max(recall) FROM m)
"""

GATE_DIAGNOSTICS = "WITH" + _DIM + """,
th AS (SELECT week, quantile_cont(engagement_score, 0.25) AS threshold FROM snapshots GROUP BY week),
lagged AS (
  SELECT fan_id, week, engagement_score AS s0,
    lag(week, 1) OVER w AS w1, lag(week, 2) OVER w AS w2, lag(week, 3) OVER w AS w3,
    lag(engagement_score, 1) OVER w AS s1, lag(engagement_score, 2) OVER w AS s2,
    lag(engagement_score, 3) OVER w AS s3
  FROM snapshots WINDOW w AS (PARTITION BY fan_id ORDER BY week)),
g AS (
  SELECT l.week, l.s0 <= th.threshold AS pct_gate,
    COALESCE(s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL AND w1 = l.week - 1
      AND w2 = l.week - 2 AND w3 = l.week - 3 AND s0 < s1 AND s1 < s2 AND s2 < s3, FALSE) AS streak
  FROM lagged l JOIN th USING (week) JOIN dim d USING (fan_id)
  WHERE d.is_planted_churn AND l.s0 IS NOT NULL),
agg AS (SELECT week, count(*) AS n_cohort_scored, count(*) FILTER (WHERE pct_gate) AS n_percentile_gate,
               count(*) FILTER (WHERE streak) AS n_streak_gate,
               count(*) FILTER (WHERE pct_gate AND streak) AS n_both
        FROM g GROUP BY week)
SELECT w.week, COALESCE(n_cohort_scored, 0) AS n_cohort_scored,
       COALESCE(n_percentile_gate, 0) AS n_percentile_gate, COALESCE(n_streak_gate, 0) AS n_streak_gate,
       COALESCE(n_both, 0) AS n_both
FROM (SELECT DISTINCT week FROM snapshots) w LEFT JOIN agg USING (week)
"""

# Wilson interval with z = 1.959963985 on precision (tp of tp + fp) and recall.
DETECTION_INTERVALS = f"""
WITH c AS ({CONFUSION_COUNTS}),
k AS (SELECT week, true_positives::DOUBLE AS tp, (true_positives + false_positives)::DOUBLE AS np,
             (true_positives + false_negatives)::DOUBLE AS nr, 1.959963985::DOUBLE AS z FROM c)
SELECT week,
  CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS precision_estimate,
  CASE WHEN np = 0 THEN 0.0 ELSE greatest(0.0, ((tp/np) + z*z/(2*np)) / (1 + z*z/np)
       - z * sqrt(((tp/np) * (1 - tp/np) + z*z/(4*np)) / np) / (1 + z*z/np)) END AS precision_lower,
  CASE WHEN np = 0 THEN 0.0 ELSE least(1.0, ((tp/np) + z*z/(2*np)) / (1 + z*z/np)
       + z * sqrt(((tp/np) * (1 - tp/np) + z*z/(4*np)) / np) / (1 + z*z/np)) END AS precision_upper,
  CASE WHEN nr = 0 THEN 0.0 ELSE tp / nr END AS recall_estimate,
  CASE WHEN nr = 0 THEN 0.0 ELSE greatest(0.0, ((tp/nr) + z*z/(2*nr)) / (1 + z*z/nr)
       - z * sqrt(((tp/nr) * (1 - tp/nr) + z*z/(4*nr)) / nr) / (1 + z*z/nr)) END AS recall_lower,
  CASE WHEN nr = 0 THEN 0.0 ELSE least(1.0, ((tp/nr) + z*z/(2*nr)) / (1 + z*z/nr)
       + z * sqrt(((tp/nr) * (1 - tp/nr) + z*z/(4*nr)) / nr) / (1 + z*z/nr)) END AS recall_upper
FROM k
"""

# Hypergeometric upper tail P(X >= k), summed term by term with lgamma.
DETECTION_VS_CHANCE = f"""
WITH c AS ({CONFUSION_COUNTS}),
pop AS (SELECT count(DISTINCT fan_id) AS big_n,
               count(DISTINCT fan_id) FILTER (WHERE is_planted_churn = 1) AS big_k FROM members),
k AS (SELECT week, true_positives AS hits, true_positives + false_positives AS draws, big_n, big_k
      FROM c, pop),
terms AS (
  SELECT week, i, exp(lgamma(big_k + 1) - lgamma(i + 1) - lgamma(big_k - i + 1)
         + lgamma(big_n - big_k + 1) - lgamma(draws - i + 1) - lgamma(big_n - big_k - draws + i + 1)
         - lgamma(big_n + 1) + lgamma(draws + 1) + lgamma(big_n - draws + 1)) AS pmf
  FROM k, LATERAL (SELECT unnest(range(greatest(hits, draws + big_k - big_n), least(big_k, draws) + 1)) AS i)
  WHERE hits > 0),
tail AS (SELECT week, sum(pmf) AS p FROM terms GROUP BY week)
SELECT k.week, CASE WHEN hits <= 0 THEN 1.0 ELSE least(1.0, COALESCE(tail.p, 0.0)) END AS p_value,
       draws * big_k::DOUBLE / big_n AS expected_hits, hits AS observed_hits,
       CASE WHEN draws * big_k = 0 THEN NULL ELSE hits / (draws * big_k::DOUBLE / big_n) END AS lift
FROM k LEFT JOIN tail USING (week)
"""

SIGNAL_RESTATEMENTS = """
WITH r AS (
  SELECT fan_id, week,
         CASE WHEN isnan(attendance_signal) THEN NULL ELSE attendance_signal END AS a,
         CASE WHEN isnan(digital_signal) THEN NULL ELSE digital_signal END AS d,
         CASE WHEN isnan(purchase_signal) THEN NULL ELSE purchase_signal END AS p, received_at
  FROM signals WHERE week >= 1)
SELECT fan_id, week, count(*) AS n_deliveries,
       count(DISTINCT (COALESCE(CAST(a AS VARCHAR), 'null'), COALESCE(CAST(d AS VARCHAR), 'null'),
                       COALESCE(CAST(p AS VARCHAR), 'null'))) AS n_versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM r GROUP BY fan_id, week
HAVING count(DISTINCT (COALESCE(CAST(a AS VARCHAR), 'null'), COALESCE(CAST(d AS VARCHAR), 'null'),
                       COALESCE(CAST(p AS VARCHAR), 'null'))) > 1
"""

RISK_GATE = """
WITH t AS (SELECT week, quantile_cont(engagement_score, 0.25) AS threshold FROM snapshots GROUP BY week)
SELECT s.fan_id, s.week, s.engagement_score, COALESCE(s.engagement_score <= t.threshold, FALSE) AS in_risk_gate
FROM snapshots s JOIN t USING (week)
"""

TIER_BUCKETS = """
SELECT fan_id, week, engagement_score, tier AS stored_tier,
  CASE WHEN engagement_score IS NULL THEN NULL WHEN engagement_score <= 25 THEN 'Dormant'
       WHEN engagement_score <= 50 THEN 'Cooling' WHEN engagement_score <= 75 THEN 'Engaged'
       ELSE 'Super Fan' END AS tier
FROM snapshots
"""

TAG_COHORT = """
SELECT s.*, CASE WHEN s.fan_id IN (SELECT fan_id FROM members WHERE is_planted_churn = 1)
                 THEN 'Planted Churn' ELSE 'Everyone Else' END AS cohort
FROM signals s
"""

ORDERED_PREVIEW = f"""
SELECT * FROM ({ENGAGEMENT_BY_PLAN}) ORDER BY avg_engagement_score NULLS LAST, week NULLS LAST, plan_tier NULLS LAST LIMIT 10
"""

MEMBER_CSV_ROUNDTRIP = "SELECT * FROM members"
