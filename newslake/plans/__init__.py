"""Ready-made jobs: each takes a SparkSession and a folder of tables and
returns the report DataFrame, lazily, for the caller to write or collect."""
