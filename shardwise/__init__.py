"""shardwise: relational tables and schemaless document collections, moved, queried and
checked with Spark DataFrames.

Subpackages:
    sources    -- reading tables, collections and JDBC sources; streaming readers
    functions  -- Column-level helpers: JSON documents, collations, shard keys
    operators  -- DataFrame-to-DataFrame operations (filters, writes, layout, audits)
    plans      -- end-to-end jobs that read a data folder and return a result DataFrame
    streaming  -- Structured Streaming jobs with restartable, idempotent sinks
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
