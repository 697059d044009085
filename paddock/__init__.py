"""paddock: a PySpark library that turns raw motor-race calendars and results
into validated, cleaned tables and per-race reports (winner and fastest lap),
published as one JSON array file per year.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and whole-stage code generation runs it.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
