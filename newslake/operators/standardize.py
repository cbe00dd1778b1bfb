"""Standard spellings for Bronze rows before they become Silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.text import clean_headline, strip


def _or_null(text: Column) -> Column:
    return F.when(text != "", text)


def standardize(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Bronze rows with clean titles, descriptions and authors, and outlets
    spelled as in the registry (``name``); blank texts become NULL.

    Outlet names match without regard to case and white space at the ends.
    One that the registry lacks is only trimmed. Url, publication text and
    body stay as delivered."""
    same = lambda name: F.lower(strip(name))
    names = registry.groupBy(same(F.col("name")).alias("__match")).agg(F.min("name").alias("__name"))
    rows = bronze.withColumn("__match", same(F.col("source.name"))).join(names, "__match", "left")
    source_name = F.coalesce("__name", _or_null(strip(F.col("source.name"))))
    cleaned = {c: _or_null(clean_headline(F.col(c))) for c in ("title", "description", "author")}
    cleaned["source"] = F.when(source_name.isNotNull(), F.struct(source_name.alias("name")))
    return rows.withColumns(cleaned).select(*bronze.columns)
