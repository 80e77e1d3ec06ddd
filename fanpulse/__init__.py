"""fanpulse: member engagement and churn analytics on Apache Spark.

Weekly behaviour signals become recency-weighted, population-ranked
engagement scores and tiers; sustained declines in the bottom of the
population are flagged as churn risk; the flags are measured against a
labelled cohort; reports, lifetime-value estimates and an idempotent log of
external weekly metrics complete the picture.  Every job is a DataFrame /
Spark SQL / Structured Streaming plan that partitions its work across the
cluster.
"""

__version__ = "0.1.0"
