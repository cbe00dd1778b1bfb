"""Column-level building blocks shared by batch and streaming jobs."""

from newslake.functions.text import (
    word_tokens,
    keyword_tokens,
    top_terms,
    clean_headline,
    contains_word,
)
from newslake.functions.times import (
    parse_instant,
    utc_hour,
    utc_day_of_week,
    utc_date,
    latency_seconds,
)
from newslake.functions.sentiment import Lexicon, sentiment_parts, sentiment_score, sentiment_label
from newslake.functions.length import char_count, length_class

__all__ = [
    "word_tokens",
    "keyword_tokens",
    "top_terms",
    "clean_headline",
    "contains_word",
    "parse_instant",
    "utc_hour",
    "utc_day_of_week",
    "utc_date",
    "latency_seconds",
    "Lexicon",
    "sentiment_parts",
    "sentiment_label",
    "char_count",
]
