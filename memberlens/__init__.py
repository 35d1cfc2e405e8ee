"""memberlens: membership and pay-per-use analytics as composable Spark DataFrame operators.

The library reads five daily tables of a content service that sells a monthly membership and
pay-per-use items (membership snapshots, purchases, engagement segments, actions and spend) and
computes membership stock, acquisition, cohort tables, revenue by tier, engagement and purchase
timing. Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's built-in
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "models"]
