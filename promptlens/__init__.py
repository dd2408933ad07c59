"""promptlens: Spark-native analytics for AI-assistant prompt logs.

The package turns raw prompt logs into cleaned, feature-rich rows, user
sessions, A/B comparisons, user profiles, a BI export and KPI reports.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so one lazy plan runs unchanged on a laptop or a
cluster.
"""

__version__ = "0.1.0"
