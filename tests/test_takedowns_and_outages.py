"""Articles that were taken down stay out, and silent outlets are noticed,
whatever the batches; on made-up deliveries."""

import datetime as dt
import json
import os
import random

from tests.conftest import bronze_row
from newslake.operators.enrich import enrich
from newslake.streaming.tables import SilverTable

DAY, NEXT_DAY = "2025-03-02T10:00:00Z", "2025-03-03T10:00:00Z"


def stored(table):
    return sorted((r["url"] or "", r["title"]) for r in table.read().select("url", "title").collect())


def test_interrupted_takedown_is_completed_by_repeating_it(spark, workdir, bronze_df, lexicon, monkeypatch):
    table = SilverTable(spark, f"{workdir}/silver")
    table.upsert(enrich(bronze_df([bronze_row(title="t", url="gone", published=DAY)]), lexicon, [], keep_ingestion=True), "a")
    listed = spark.createDataFrame([("gone",)], "url string")
    with monkeypatch.context() as broken:
        broken.setattr(table, "apply", lambda *_: None)
        table.take_down(listed)
    assert stored(table) == [("gone", "t")]
    table.take_down(listed)
    assert stored(table) == []


def outages(deliveries, names):
    """Outages of each outlet, from all stamps at once."""
    out = set()
    for key, name in names.items():
        stamps = sorted({s for source, s in deliveries if source and source.strip().lower() == name.lower()})
        for i, since in enumerate(stamps[1:], 1):
            resumed = stamps[i + 1] if i + 1 < len(stamps) else None
            silence = (resumed or max(s for _, s in deliveries)) - since
            if silence > dt.timedelta(days=1) and silence * i > 5 * (since - stamps[0]):
                out.add((key, name, since, resumed))
    return out
