"""Which fields and JSON types the landing files hold.

Bronze reads a fixed schema: it drops other fields and turns values of other
types to text or NULL without a word. This report shows what it meets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def articles_of(line: str) -> list[dict]:
    """The articles of a line: an object, or an array of nothing but objects."""
    try:
        value = json.loads(line, strict=False)
    except (ValueError, RecursionError):
        return []
    values = value if isinstance(value, list) else [value]
    return values if all(isinstance(v, dict) for v in values) else []


def typed_fields(article: dict) -> set[tuple[str, str]]:
    """Every field with its JSON type; those of inner objects by their path."""
    found, inner = set(), [("", article)]
    while inner:
        prefix, fields = inner.pop()
        for name, value in fields.items():
            found.add((prefix + name, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                inner.append((f"{prefix}{name}.", value))
    return found


def declared_fields(schema: T.StructType, prefix: str = "") -> list[str]:
    out = []
    for field in schema.fields:
        out.append(prefix + field.name)
        if isinstance(field.dataType, T.StructType):
            out += declared_fields(field.dataType, f"{prefix}{field.name}.")
    return out


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[tuple[str, str], list[int]] = {}
        for body, modified in zip(batch["body"], batch["modified"]):
            for line in (body or "").split("\n"):
                for article in articles_of(line):
                    for field in typed_fields(article):
                        n, first, last = counts.get(field, (0, modified, modified))
                        counts[field] = [n + 1, min(first, modified), max(last, modified)]
        # Half a surrogate pair, which JSON can escape, has no place in a column.
        rows = [(name.encode("utf-8", "replace").decode(), kind, *c) for (name, kind), c in counts.items()]
        yield pd.DataFrame(rows, columns=["field", "json_type", "articles", "first", "last"])


def schema_drift(files: DataFrame, schema: T.StructType) -> DataFrame:
    """Per field and JSON type in ``files`` (``body, modified_at``): how many
    articles have it, the first and last file time, and whether ``schema``
    declares the field. Lines that hold no articles are left out.

    Objects nest to any depth, which SQL can't follow, so lines are walked in
    Python; each Arrow batch is counted before anything is shuffled."""
    counts = files.select("body", F.unix_micros("modified_at").alias("modified")).mapInPandas(
        _count_fields, "field string, json_type string, articles bigint, first bigint, last bigint")
    return counts.groupBy("field", "json_type").agg(
        F.sum("articles").alias("articles"), F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
    ).withColumn("declared", F.col("field").isin(declared_fields(schema)))
