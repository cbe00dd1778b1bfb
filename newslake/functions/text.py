"""Text building blocks: word tokens, keyword tokens, top terms, headline cleanup.

Everything here is a native Spark expression (regular expressions and
higher-order array functions), so it runs inside the JVM and composes with
whole-stage code generation. The one exception is Unicode normalisation, which
Spark SQL lacks; ``clean_headline`` runs it as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word is a maximal run of Unicode letters, digits and underscore (the same
# set as Python's ``\w``); combining marks are not letters, so a decomposed
# accent splits a word in two.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# A keyword token is a word made only of three or more ASCII letters.
KEYWORD_PATTERN = r"^[a-z]{3,}$"
# The same with letters of any script, accented ones included.
ANY_LETTER_PATTERN = r"^\p{L}{3,}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str) -> Column:
    """Words of the lower-cased text, in order, repeats kept; NULL stays NULL."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def keyword_tokens(text: Column | str, stop_words: Iterable[str], accents: bool = False) -> Column:
    """Candidate keywords of a text, in order with repeats; ``[]`` for NULL.

    A word holding an accent, digit or underscore is dropped whole rather than
    cut, and stop words are removed. With ``accents``, words of any letters
    stay ("inovação").
    """
    stop = sorted(set(stop_words))
    words = word_tokens(text)

    def keep(w: Column) -> Column:
        cond = w.rlike(ANY_LETTER_PATTERN if accents else KEYWORD_PATTERN)
        if stop:
            cond = cond & ~w.isin(stop)
        return cond

    return F.coalesce(F.filter(words, keep), F.array().cast("array<string>"))


def top_terms(tokens: Column | str, n: int) -> Column:
    """The ``n`` most frequent distinct tokens; ties go to the earliest token.

    Each distinct token becomes ``(-count, first position, token)`` and the
    array of those structs is sorted, so the result is deterministic. The cost
    is quadratic in the token count, which suits headlines.
    """
    toks = _col(tokens)
    distinct = F.array_distinct(toks)
    ranked = F.array_sort(
        F.transform(
            distinct,
            lambda w, i: F.struct(
                (-F.size(F.filter(toks, lambda t: t == w))).alias("neg_count"),
                i.alias("first_pos"),
                w.alias("term"),
            ),
        )
    )
    return F.transform(F.slice(ranked, 1, n), lambda s: s["term"])


def contains_word(text: Column | str, term: str) -> Column:
    """True when ``term`` (case-insensitive) is one of the words of ``text``."""
    return F.coalesce(F.array_contains(word_tokens(text), term.lower()), F.lit(False))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form, NULL kept (Spark SQL has no native equivalent)."""
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else None)


# Entities decoded by clean_headline. ``&amp;`` is decoded last so that every
# entity is decoded exactly once ("&amp;lt;" becomes "&lt;", not "<").
HTML_ENTITIES = [("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&#39;", "'"), ("&amp;", "&")]


def clean_headline(title: Column | str) -> Column:
    """Display form of a headline: NFC, tags removed, basic entities decoded,
    white-space runs (including no-break space) collapsed, ends trimmed."""
    c = nfc(_col(title))
    c = F.regexp_replace(c, r"<[^>]*>", "")
    for entity, char in HTML_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    c = F.regexp_replace(c, "[ \\t\\r\\n\\u00a0]+", " ")
    return F.trim(c)


def strip(text: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def collapse_spaces(text: Column | str) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(strip(text), r"(?U)\s+", " ")
