import math
import os

import duckdb
import pytest

from newslake.plans import gold, labels

# The tables at sf0.01 and the small copy with nulls, repeats and repeated keys.
FOLDERS = ["sf0.01", "odd"]
SF_MAIN = "sf0.01"
TABLES = ["raw_articles", "sentiment_lexicon", "stop_words", "news_sources", "editor_labels", "search_responses"]


def normalize(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def key(row):
    return tuple((v is not None, str(v)) for v in row)


def test_reports_agree_on_tied_deliveries(spark, data_root):
    """A report reading few Silver columns picks the same delivery of a key
    as the full Silver table, even where deliveries tie on their stamp."""
    from newslake.operators.marts import sentiment_by_source
    from newslake.plans import common

    tables_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(data_root, SF_MAIN)
    narrow = gold.sentiment_by_source(spark, tables_dir)
    full = sentiment_by_source(common.silver(spark, tables_dir))
    assert narrow.exceptAll(full).count() == 0 and full.exceptAll(narrow).count() == 0
