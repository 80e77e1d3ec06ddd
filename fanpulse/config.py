"""Default parameters of the scoring, churn and valuation rules."""

# Trailing window of weeks averaged into a member's weekly signal means.
WINDOW = 6
# Number of strict week-over-week score drops that make a decline streak.
DECLINE_WEEKS = 3
# Percentile of a week's scores at or below which a declining member is at risk.
RISK_PERCENTILE = 25.0

# Behaviour signals, in the order attendance, digital, purchase.
SIGNAL_COLUMNS = ("attendance_signal", "digital_signal", "purchase_signal")
MEAN_COLUMNS = ("attendance_mean", "digital_mean", "purchase_mean")
PCT_COLUMNS = ("attendance_pct", "digital_pct", "purchase_pct")
# Weights of the three signal percentiles in the engagement score, in tenths
# (0.4 attendance, 0.3 digital, 0.3 purchase).
SCORE_WEIGHTS_TENTHS = (4, 3, 3)

# Tier labels and their right-closed upper score bounds.
TIER_CUTS = ((25.0, "Dormant"), (50.0, "Cooling"), (75.0, "Engaged"))
TOP_TIER = "Super Fan"
TIERS = ("Dormant", "Cooling", "Engaged", "Super Fan")

# Placeholder lifetime-value tables: yearly plan value, expected remaining
# years by engagement tier, and the factor applied when a member is at risk.
PLAN_VALUE = {"standard": 2000.0, "premium": 6000.0, "club": 15000.0}
TIER_YEARS = {"Dormant": 0.5, "Cooling": 2.0, "Engaged": 5.0, "Super Fan": 8.0}
AT_RISK_VALUE_FACTOR = 0.5

# Weekly decay factor of the planted decline used to backtest the churn rule.
DECLINE_FACTOR = 0.85

# z values of the accepted Wilson interval confidence levels.
WILSON_Z = {0.95: 1.959963985, 0.99: 2.575829304}

# External feeds and the metric names each one logs.
FEED_METRICS = {
    "seatgeek": ("avg_event_popularity", "avg_event_score"),
    "google_trends": ("search_interest_score",),
    "wikipedia_pageviews": ("pageview_count",),
}
