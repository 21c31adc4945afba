"""Predefined queries. Each takes a SparkSession and the source data directory.

Queries that wrap a job run it, including its exports and reports, in a new directory under
``spark.checkpoint.dir``. To retain the exports, run the job from :mod:`navmill.plans` instead.
"""

import datetime as dt

# End date of the source history, and the default reference date for age and recency calculations.
SNAPSHOT_DATE = dt.date(2026, 9, 5)
