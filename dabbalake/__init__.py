"""dabbalake: a food-delivery analytics lake on Spark.

Raw CSV exports and a live JSON order feed are landed as text, cleaned into
typed processed tables, rolled up into curated KPI tables and queried for
business reports. Every job is a Spark DataFrame plan; see ``dabbalake.jobs``
for the runnable entry points.
"""

__all__ = ["jobs"]
