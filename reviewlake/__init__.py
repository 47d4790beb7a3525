"""Spark batch and streaming analytics for a `::`-separated business-review dump and plain text.

Modules:

- ``functions``: column expressions (record splitting, tokens, strict numbers, comma lists).
- ``sources``: table loaders, text readers and key/value report files.
- ``operators``: reusable DataFrame operators (filters, joins, aggregates, ordering, sketches).
- ``plans``: the analytic queries, each a DataFrame -> DataFrame function.
- ``streaming``: Structured Streaming versions of the counting, rating and ingest jobs.
- ``jobs``: one ``(spark, tables_dir)`` runner per query over the Parquet tables.
- ``cli``: ``python -m reviewlake`` runs a query over Parquet tables or raw text files and writes
  its report or table.
"""

__version__ = "0.1.0"
