import datetime as dt
import json
import os
import time

import pytest

from newslake.operators.dedupe import dedupe_latest
from newslake.operators.enrich import enrich
from newslake.operators.marts import sentiment_by_source
from newslake.streaming.bronze import ingest_landing, read_bronze, start_bronze_ingest
from newslake.streaming.tables import SilverTable
from tests.conftest import TEST_STOP_WORDS, bronze_row

T1 = "2025-03-01T10:00:00Z"
T2 = "2025-03-01T11:00:00Z"


def stamp(minutes):
    return dt.datetime(2025, 3, 3, 12, 0) + dt.timedelta(minutes=minutes)


def row(url, published, payload, minutes=0):
    return bronze_row("S", None, "t", payload, url, published, "c", stamp(minutes))


def silver_pairs(table):
    return sorted(
        ((r["url"], r["published_at"], r["description"]) for r in table.read().collect()),
        key=lambda t: tuple("" if v is None else str(v) for v in t),
    )


def upsert(table, bronze_df, lexicon, rows, batch_id):
    batch = bronze_df(rows)
    return table.upsert(enrich(dedupe_latest(batch), lexicon, TEST_STOP_WORDS, keep_ingestion=True), batch_id)


P1 = dt.datetime(2025, 3, 1, 10)
P2 = dt.datetime(2025, 3, 1, 11)


@pytest.mark.parametrize(
    "target,batch,expected",
    [
        ([], [row("a", T1, "v1")], [("a", P1, "v1")]),
        ([row("a", T1, "v1")], [row("a", T1, "v2", 1)], [("a", P1, "v2")]),
        ([row("a", T1, "v1")], [row("a", T1, None, 1)], [("a", P1, None)]),
        ([row("a", T1, "v1")], [row("a", T2, "v2", 1)], [("a", P1, "v1"), ("a", P2, "v2")]),
        ([row("a", T1, "v0")], [row("a", T1, "v1", 1), row("a", T1, "v2", 2)], [("a", P1, "v2")]),
        (
            [row(None, T1, "v0")],
            [row(None, T1, "v1", 1), row(None, T1, "v2", 2)],
            [(None, P1, "v0"), (None, P1, "v1"), (None, P1, "v2")],
        ),
        ([row("a", None, "v0")], [row("a", None, "v1", 1)], [("a", None, "v0"), ("a", None, "v1")]),
        ([row("a", T1, "v1")], [], [("a", P1, "v1")]),
        # The same instant written with an offset is the same key.
        ([row("a", T1, "v1")], [row("a", "2025-03-01T07:00:00-03:00", "v2", 1)], [("a", P1, "v2")]),
        # An older delivery arriving later does not win.
        ([row("a", T1, "new", 5)], [row("a", T1, "old", 1)], [("a", P1, "new")]),
    ],
)
def test_keyed_upsert_cases(spark, bronze_df, lexicon, workdir, target, batch, expected):
    table = SilverTable(spark, f"{workdir}/silver")
    upsert(table, bronze_df, lexicon, target, 0)
    upsert(table, bronze_df, lexicon, batch, 1)
    assert silver_pairs(table) == sorted(expected, key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_replayed_batch_changes_nothing(spark, bronze_df, lexicon, workdir):
    table = SilverTable(spark, f"{workdir}/silver")
    rows = [row(None, T1, "k1"), row("a", T1, "v1"), row("b", None, "k2")]
    assert upsert(table, bronze_df, lexicon, rows, 0)
    before = silver_pairs(table)
    assert not upsert(table, bronze_df, lexicon, rows, 0)
    assert silver_pairs(table) == before and len(before) == 3


def test_batch_lost_after_publish_is_published_once(spark, bronze_df, lexicon, workdir, monkeypatch):
    import newslake.streaming.tables as tables_module

    table = SilverTable(spark, f"{workdir}/silver")
    upsert(table, bronze_df, lexicon, [row("a", T1, "v1")], 0)
    batch = enrich(dedupe_latest(bronze_df([row(None, T1, "k"), row("a", T1, "v2", 1)])), lexicon, TEST_STOP_WORDS,
                   keep_ingestion=True)
    real_write = tables_module.storage.write_text

    def crash_on_marker(path, text):
        if "/_batches/" in path:
            raise RuntimeError("process lost")
        real_write(path, text)

    monkeypatch.setattr(tables_module.storage, "write_text", crash_on_marker)
    with pytest.raises(RuntimeError):
        table.upsert(batch, 1)
    monkeypatch.setattr(tables_module.storage, "write_text", real_write)
    assert table.upsert(batch, 1)
    assert silver_pairs(table) == [(None, P1, "k"), ("a", P1, "v2")]


def write_file(folder, name, text, mtime):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def article(i):
    return json.dumps({"source": {"id": None, "name": "S"}, "title": f"t{i}", "url": f"u{i}",
                       "publishedAt": "2025-01-01T00:00:00Z"})


def test_bronze_ingest_batches_and_restart(spark, workdir):
    landing = f"{workdir}/landing"
    for i in range(20):
        write_file(landing, f"run=1/article_{i}.json", article(i), 1_700_000_000 + i)
    ingest_landing(spark, landing, f"{workdir}/bronze", f"{workdir}/ck", max_files_per_trigger=5)
    bronze = read_bronze(spark, f"{workdir}/bronze")
    assert bronze.count() == 20
    assert bronze.select("ingestion_tms").distinct().count() == 4
    ingest_landing(spark, landing, f"{workdir}/bronze", f"{workdir}/ck")
    assert read_bronze(spark, f"{workdir}/bronze").count() == 20
    write_file(landing, "run=1/article_0.json", article(100), time.time())
    write_file(landing, "run=2/article_new.json", article(21), time.time())
    ingest_landing(spark, landing, f"{workdir}/bronze", f"{workdir}/ck")
    titles = sorted(r[0] for r in read_bronze(spark, f"{workdir}/bronze").select("title").collect())
    assert len(titles) == 21 and "t21" in titles and "t100" not in titles


def test_bronze_ingest_writes_one_file_per_small_batch(spark, workdir):
    """Small landing files share a task, under the session's own settings."""
    landing = f"{workdir}/landing"
    for i in range(10):
        write_file(landing, f"article_{i}.json", article(i), 1_700_000_000 + i)
    before = spark.conf.getAll
    ingest_landing(spark, landing, f"{workdir}/bronze", f"{workdir}/ck", max_files_per_trigger=5)
    bronze = read_bronze(spark, f"{workdir}/bronze")
    assert bronze.count() == 10 and len(bronze.inputFiles()) == 2
    assert spark.conf.getAll == before


def test_batch_lost_during_publish_is_finished_on_replay(spark, bronze_df, lexicon, workdir, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    table = SilverTable(spark, f"{workdir}/silver")
    upsert(table, bronze_df, lexicon, [row("a", T1, "v1"), row("b", T2, "w1")], 0)
    batch = enrich(dedupe_latest(bronze_df([row(None, T1, "k"), row("a", T1, "v2", 1)])), lexicon, TEST_STOP_WORDS,
                   keep_ingestion=True)
    real_parquet = DataFrameWriter.parquet

    def crash_on_publish(self, path, *args, **kwargs):
        if path == table.data:
            raise RuntimeError("process lost")
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", crash_on_publish)
    with pytest.raises(RuntimeError):
        table.upsert(batch, 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)
    assert silver_pairs(table) == [("a", P1, "v1"), ("b", P2, "w1")]
    assert table.upsert(batch, 1)
    assert silver_pairs(table) == [(None, P1, "k"), ("a", P1, "v2"), ("b", P2, "w1")]
    assert not table.upsert(batch, 1)


def test_daily_keyed_table_replaces_groups_including_null_keys(spark, workdir):
    from pyspark.sql import types as T

    from newslake.streaming.tables import DailyKeyedTable

    schema = T.StructType([
        T.StructField("source_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("deliveries", T.LongType()),
    ])
    w1, w2 = dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 2, 10)
    table = DailyKeyedTable(spark, f"{workdir}/result", schema, ["source_name", "window_start"], "window_start")
    table.replace(spark.createDataFrame([("S", w1, 1), (None, w1, 1), ("S", w2, 1)], schema), 0)
    table.replace(spark.createDataFrame([(None, w1, 3), ("S", w1, 2)], schema), 1)
    table.replace(spark.createDataFrame([(None, w1, 99)], schema), 1)
    got = sorted((r["source_name"] or "", r["window_start"], r["deliveries"]) for r in table.read().collect())
    assert got == [("", w1, 3), ("S", w1, 2), ("S", w2, 1)]


def test_quarantine_builds_silver_from_the_other_rows(spark, data_root, workdir):
    from newslake.functions.times import parse_instant
    from newslake.plans import common, quality

    tables_dir = f"{data_root}/sf0.001"
    quarantined = quality.quarantine_invalid(spark, tables_dir, f"{workdir}/quarantine", f"{workdir}/silver")
    rows = common.bronze(spark, tables_dir).select("url", parse_instant("publishedAt").alias("at")).collect()
    passing = [(r["url"], r["at"]) for r in rows if r["url"] and r["url"].strip() and r["at"]]
    silver = [tuple(r) for r in spark.read.parquet(f"{workdir}/silver").select("url", "published_at").collect()]
    assert quarantined.count() + len(passing) == len(rows)
    assert len(silver) == len(set(silver)) and set(silver) == set(passing)


def test_bucket_count_is_fixed_at_creation(spark, bronze_df, lexicon, workdir):
    urls = [f"u{i}" for i in range(6)]
    upsert(SilverTable(spark, f"{workdir}/silver", 1), bronze_df, lexicon, [row(u, T1, "v1") for u in urls], 0)
    table = SilverTable(spark, f"{workdir}/silver", 8)
    upsert(table, bronze_df, lexicon, [row(u, T1, "v2", 1) for u in urls], 1)
    assert silver_pairs(table) == [(u, P1, "v2") for u in urls]


def test_keyless_rows_leave_earlier_files_alone(spark, bronze_df, lexicon, workdir):
    def files():
        return {(d, f, os.stat(os.path.join(d, f)).st_ino) for d, _, names in os.walk(f"{workdir}/silver/data")
                for f in names if f.startswith("part-")}

    table = SilverTable(spark, f"{workdir}/silver")
    upsert(table, bronze_df, lexicon, [row("a", None, "v1"), row(None, T1, "v2"), row("b", T1, "v3")], 0)
    before = files()
    upsert(table, bronze_df, lexicon, [row("a", None, "v4"), row("c", T2.replace("03-01", "03-02"), "v5")], 1)
    assert before and before <= files() and table.read().count() == 5


def test_interrupted_batch_is_finished_before_another_writer_merges(spark, bronze_df, lexicon, workdir, monkeypatch):
    from newslake.sources import storage

    table = SilverTable(spark, f"{workdir}/silver")
    real_write = storage.write_text

    def crash_on_marker(path, text):
        if "/_batches/" in path:
            raise RuntimeError("process lost")
        real_write(path, text)

    monkeypatch.setattr(storage, "write_text", crash_on_marker)
    with pytest.raises(RuntimeError):
        upsert(table, bronze_df, lexicon, [row("a", T1, "v1")], "one-0")
    monkeypatch.setattr(storage, "write_text", real_write)
    upsert(table, bronze_df, lexicon, [row("b", T1, "w1")], "two-0")
    assert not upsert(table, bronze_df, lexicon, [row("a", T1, "v1")], "one-0")
    assert silver_pairs(table) == [("a", P1, "v1"), ("b", P1, "w1")]


def test_upsert_deals_stored_rows_once(spark, bronze_df, lexicon, workdir, monkeypatch):
    """Neither a large folder nor its merge sends rows through a second shuffle by key."""
    import newslake.streaming.tables as tables_module

    monkeypatch.setattr(tables_module, "MERGE_ROWS", 3)
    table = SilverTable(spark, f"{workdir}/silver")
    urls = [f"u{i}" for i in range(20)]
    upsert(table, bronze_df, lexicon, [row(u, T1, "v1") for u in urls], 0)
    upsert(table, bronze_df, lexicon, [row(u, T1, "v2", 1) for u in urls[5:]] + [row(None, T1, "v3")], 1)
    expected = [(u, P1, "v1" if u in urls[:5] else "v2") for u in urls] + [(None, P1, "v3")]
    assert silver_pairs(table) == sorted(expected, key=lambda t: tuple("" if v is None else str(v) for v in t))
    plan = table._merged(table.read_storage(), "bronze")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(pub_date" in plan and "hashpartitioning(url" not in plan


def test_silver_files_are_compressed_with_zstd(spark, bronze_df, lexicon, workdir):
    from pyarrow import parquet

    table = SilverTable(spark, f"{workdir}/silver")
    upsert(table, bronze_df, lexicon, [row("a", T1, "v1")], 0)
    files = [f.removeprefix("file://") for f in table.read_storage().inputFiles()]
    stored = [parquet.ParquetFile(f).metadata for f in files]
    assert {m.row_group(0).column(0).compression for m in stored if m.num_rows} == {"ZSTD"}


def test_bronze_ingest_compiles_no_code_per_batch(spark, workdir, capsys):
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.json", "w") as f:
        f.write('{"title": "t"}')
    query = start_bronze_ingest(spark, landing, f"{workdir}/bronze", f"{workdir}/ck")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "FileScan json" in plan and "*(" not in plan
