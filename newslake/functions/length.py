"""Body length features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length classes of an article body, as stored in Silver.
UNKNOWN = "Desconhecido"
SHORT = "Curta"
MEDIUM = "Média"
LONG = "Longa"

# Bounds of the medium class, both inclusive.
MEDIUM_MIN = 500
MEDIUM_MAX = 1500


def char_count(content: Column) -> Column:
    """Unicode code points, spaces and line breaks included; NULL stays NULL."""
    return F.length(content).cast("int")


def length_class(count: Column) -> Column:
    return (
        F.when(count.isNull(), F.lit(UNKNOWN))
        .when(count < MEDIUM_MIN, F.lit(SHORT))
        .when(count.between(MEDIUM_MIN, MEDIUM_MAX), F.lit(MEDIUM))
        .otherwise(F.lit(LONG))
    )
