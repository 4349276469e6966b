"""Spark-native market-data engine.

Loads daily and intraday price polls, keeps a security master and adjusted
prices current through idempotent merges, detects corporate actions,
computes rolling least-squares trends over many lookbacks, finds and repairs
missing trading days, ingests dated company snapshots and answers analyst
queries in long or date-by-symbol form.  Everything is expressed with the
DataFrame API so Catalyst plans the work and Spark distributes it.
"""

__all__ = ["session", "schemas", "jobs"]
