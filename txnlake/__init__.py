"""txnlake: a Spark-native payment lake.

Validates and tokenizes raw payment messages, lands them in one Silver table,
detects fraud with event-time windows in batch and Structured Streaming, and
builds the cashflow, user and alert marts, reports, fraud features, data
quality suites, pipeline health metrics and table maintenance jobs on top.
Every job is a composable ``DataFrame -> DataFrame`` function; I/O stays at
the edges (``txnlake.sources``).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
