"""newslake: a PySpark news analytics lakehouse.

Articles land as JSON, stream into an append-only Bronze table, are enriched
(sentiment, keywords, time, length and latency features) and upserted by key
into Silver, and are summarised into Gold reporting tables. Every step is a
DataFrame function built from Spark's own expressions so that Catalyst can
prune, push down and pipeline it, in batch and in Structured Streaming alike.

Layout:

- ``functions``: ``Column -> Column`` building blocks (tokens, time, sentiment).
- ``operators``: ``DataFrame -> DataFrame`` steps (enrich, dedupe, upsert, marts).
- ``sources``: readers and writers (tables, JSON landing files, search responses).
- ``streaming``: the Bronze, Silver and Gold streaming jobs and live monitors.
- ``plans``: ready-made jobs over a folder of tables, one function per report.
"""

__version__ = "0.1.0"
