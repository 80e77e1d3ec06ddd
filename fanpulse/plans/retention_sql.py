"""Reference SQL (DuckDB dialect) of the retention reports, on top of that of the season's scores."""

from fanpulse.plans import season_sql

# Changes are whole fractions here; multiplied by both other denominators they compare exactly.
DECLINE_DRIVERS = season_sql.SEASON_SNAPSHOTS.rsplit("SELECT", 1)[0] + """,
began AS (
  SELECT f.fan_id, f.week, f.engagement_score - b.engagement_score AS score_change,
    20 * (t.ra * p.na - p.ra * t.na)::HUGEINT AS ca, (t.na * p.na)::HUGEINT AS ma,
    15 * (t.rd * p.nd - p.rd * t.nd)::HUGEINT AS cd, (t.nd * p.nd)::HUGEINT AS md,
    15 * (t.rp * p.np - p.rp * t.np)::HUGEINT AS cp, (t.np * p.np)::HUGEINT AS mp
  FROM flagged f
  JOIN flagged b ON b.fan_id = f.fan_id AND b.week = f.week - 3
  JOIN ranks t ON t.fan_id = f.fan_id AND t.week = f.week
  JOIN ranks p ON p.fan_id = f.fan_id AND p.week = f.week - 3
  WHERE f.at_risk)
SELECT fan_id, week, score_change, ca::DOUBLE / ma AS attendance_change, cd::DOUBLE / md AS digital_change,
  cp::DOUBLE / mp AS purchase_change,
  CASE WHEN ca * md <= cd * ma AND ca * mp <= cp * ma THEN 'attendance'
       WHEN cd * mp <= cp * md THEN 'digital' ELSE 'purchase' END AS main_driver
FROM began
"""

DETECTION_DELAY = season_sql.SEASON_SNAPSHOTS.rsplit("SELECT", 1)[0] + """,
cohort AS (
  SELECT DISTINCT fan_id, decline_start_week AS start FROM members
  WHERE is_planted_churn = 1 AND decline_start_week IS NOT NULL),
noticed AS (
  SELECT c.fan_id, c.start, min(f.week) AS first_flag
  FROM cohort c LEFT JOIN flagged f ON f.fan_id = c.fan_id AND f.at_risk AND f.week >= c.start
  GROUP BY c.fan_id, c.start)
SELECT start AS decline_start_week, first_flag - start AS weeks_to_flag, count(*) AS n_members
FROM noticed GROUP BY ALL
"""

LAPSED_MEMBERS = season_sql.SEASON_SNAPSHOTS.rsplit("SELECT", 1)[0] + """,
dim AS (SELECT DISTINCT fan_id, lower(regexp_replace(plan_tier, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS plan_tier FROM members),
active AS (SELECT fan_id, max(week) AS last_active_week FROM signals WHERE week >= 1 GROUP BY fan_id),
ever AS (SELECT fan_id, bool_or(at_risk) AS was_flagged FROM flagged GROUP BY fan_id)
SELECT d.fan_id, d.plan_tier, a.last_active_week, f.engagement_score, f.tier,
  COALESCE(e.was_flagged, FALSE) AS was_flagged,
  CASE d.plan_tier WHEN 'standard' THEN 2000.0 WHEN 'premium' THEN 6000.0 WHEN 'club' THEN 15000.0 END::DOUBLE
  * CASE f.tier WHEN 'Dormant' THEN 0.5 WHEN 'Cooling' THEN 2.0 WHEN 'Engaged' THEN 5.0 WHEN 'Super Fan' THEN 8.0 END::DOUBLE
  * CASE WHEN f.at_risk THEN 0.5 ELSE 1.0 END AS clv
FROM dim d LEFT JOIN active a USING (fan_id) LEFT JOIN ever e USING (fan_id)
LEFT JOIN flagged f ON f.fan_id = d.fan_id AND f.week = a.last_active_week
WHERE d.fan_id NOT IN (SELECT fan_id FROM flagged WHERE week = (SELECT max(week) FROM signals WHERE week >= 1))
"""
