"""Workforce burnout analytics on Spark: data quality, statistics, risk models and watchlists."""

__version__ = "0.1.0"
