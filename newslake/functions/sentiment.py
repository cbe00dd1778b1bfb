"""Lexicon sentiment scoring as native Spark expressions.

The scorer is a lexicon method (Taboada et al., "Lexicon-Based Methods for
Sentiment Analysis", Computational Linguistics, 2011) reduced to integers so
that every engine computes the same labels:

- words are the lower-cased ``word_tokens`` of the text;
- a hit is a word of kind ``polar``; it adds ``10 x polarity``, or
  ``-5 x polarity`` when the word just before it is a ``negator``;
- with sum ``m`` over ``n`` hits, the score is ``m / (1000 n)`` (0.0 without
  hits) and the label is decided on the integers: ``Positivo`` when
  ``m > 100 n``, ``Negativo`` when ``m < -100 n``, else ``Neutro``;
- NULL or empty text gives ``(0.0, Indeterminado)``.

A ``Lexicon`` is inlined into the expression as a constant map, so scoring
needs no join and no shuffle; ``operators.sentiment`` joins a lexicon that is
given as a table. A polar word without a polarity is a hit that adds 0.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.text import word_tokens

# Sentiment labels, as stored in Silver and Gold.
POSITIVE = "Positivo"
NEGATIVE = "Negativo"
NEUTRAL = "Neutro"
UNDETERMINED = "Indeterminado"

# Weights applied to a polarity (in hundredths) for a plain and a negated hit.
HIT_WEIGHT = 10
NEGATED_WEIGHT = -5


@dataclass(frozen=True)
class Lexicon:
    """Polar words with integer polarity (hundredths) and negator words."""

    polar: dict[str, int] = field(default_factory=dict)
    negators: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        """Load a ``word, polarity, kind`` table."""
        rows = lexicon.select("word", "polarity", "kind").where(F.col("word").isNotNull()).collect()
        polar = {r["word"]: int(r["polarity"] or 0) for r in rows if r["kind"] == "polar"}
        negators = tuple(sorted(r["word"] for r in rows if r["kind"] == "negator"))
        return cls(polar=polar, negators=negators)

    def polarity_map(self) -> Column:
        """The polar words as a constant ``map<string,bigint>``. It is written
        as one JSON literal, which Catalyst folds into a map constant, so
        building it costs two calls instead of one per word."""
        text = json.dumps({w: self.polar[w] for w in sorted(self.polar)}, ensure_ascii=False)
        return F.from_json(F.lit(text), "map<string,bigint>")


def sentiment_parts(text: Column, lexicon: Lexicon) -> Column:
    """``struct<m: bigint, n: bigint>`` for a text: weighted polarity sum and
    hit count, in one left-to-right pass that remembers the previous word."""
    polar_words = sorted(lexicon.polar)
    polarity = lexicon.polarity_map()
    negators = list(lexicon.negators)
    init = F.struct(
        F.lit(0).cast("bigint").alias("m"),
        F.lit(0).cast("bigint").alias("n"),
        F.lit(None).cast("string").alias("prev"),
    )

    def step(acc: Column, w: Column) -> Column:
        hit = w.isin(polar_words) if polar_words else F.lit(False)
        negated = acc["prev"].isin(negators) if negators else F.lit(False)
        weight = F.when(negated, F.lit(NEGATED_WEIGHT)).otherwise(F.lit(HIT_WEIGHT))
        gain = F.when(hit, F.try_element_at(polarity, w) * weight).otherwise(F.lit(0))
        return F.struct(
            (acc["m"] + gain).cast("bigint").alias("m"),
            (acc["n"] + F.when(hit, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("n"),
            w.alias("prev"),
        )

    return F.aggregate(
        word_tokens(text), init, step, lambda acc: F.struct(acc["m"].alias("m"), acc["n"].alias("n"))
    )


def _blank(text: Column) -> Column:
    return text.isNull() | (text == F.lit(""))


def sentiment_score(text: Column, m: Column, n: Column) -> Column:
    """``m / (1000 n)`` as FLOAT; 0.0 without hits or text."""
    return (
        F.when(_blank(text) | F.coalesce(n, F.lit(0)).eqNullSafe(0), F.lit(0.0))
        .otherwise(m / (F.lit(1000.0) * n))
        .cast("float")
    )


def sentiment_label(text: Column, m: Column, n: Column) -> Column:
    """Label decided on the integers, before the score is narrowed to FLOAT,
    so that exactly +-0.1 is ``Neutro``."""
    m0, n0 = F.coalesce(m, F.lit(0)), F.coalesce(n, F.lit(0))
    return (
        F.when(_blank(text), F.lit(UNDETERMINED))
        .when(m0 > n0 * 100, F.lit(POSITIVE))
        .when(m0 < n0 * -100, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )
