"""tidemark: change-data ingestion and analytics for a job site, on Spark.

The library repairs dirty delimited exports, loads them incrementally into
keyed source tables, turns table changes into JSON change events, decodes
those events into typed serving tables in batch or with Structured
Streaming, and answers dashboard and tracking analytics over the result.

Every operator is a DataFrame-to-DataFrame (or Column-to-Column) function
built from Spark's own expressions, so Catalyst can prune, push down and
generate code for the whole plan.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
