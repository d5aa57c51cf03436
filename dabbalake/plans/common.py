"""Predicates on processed orders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delivered() -> Column:
    """Status exactly 'delivered' (case and spaces matter)."""
    return F.col("status") == "delivered"


def cancelled() -> Column:
    """Status exactly 'cancelled'."""
    return F.col("status") == "cancelled"
