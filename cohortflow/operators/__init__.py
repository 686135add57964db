"""Reusable relational operators built from DataFrame calls."""

from cohortflow.operators.aggregates import keep_group_max
from cohortflow.operators.select import latest_per_key

__all__ = ["keep_group_max", "latest_per_key"]
