"""Every stage of the corpus pipeline on odd documents, and the whole run."""

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, mix string, secrets int, n_chars int"


def prose(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: odd texts, copies, insults as toxic texts, and an
    invented password."""
    texts = {0: None, 1: "", 2: " \n", 3: prose(3, 60), 4: prose(3, 60).upper(), 5: f"é password=abcdefgh1 {prose(5, 30)}", 6: prose(6, 5000)}
    texts |= {i: prose(i, 40) + (" you idiot" if i % 3 == 0 else "") for i in range(10, 130)}
    rows = [(i, t, f"s{i % 2}" if i != 6 else None, "old", 1, None if t is None else len(t)) for i, t in texts.items()]
    return rows + [rows[3], (None, prose(9, 30), None, None, None, None)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(10, 130)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def kept(spark, stage, rows, tables):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns and stage(spark, docs.limit(0), tables).count() == 0
    return found.collect()


def test_toxic_documents_go(spark, rows, tables):
    found = kept(spark, corpus_pipeline.reject_toxic, rows, tables)
    assert Counter(map(tuple, found)) == Counter(r for r in rows if "idiot" not in (r[1] or ""))


def test_one_of_each_group_stays(spark, rows, tables):
    found = Counter(r["doc_id"] for r in kept(spark, corpus_pipeline.drop_near_duplicates, rows, tables))
    assert found == Counter(r[0] for r in rows[:-2] if r[0] != 4) + Counter([None])


def test_secrets_are_masked(spark, rows, tables):
    found = {r["doc_id"]: r for r in kept(spark, corpus_pipeline.mask_secrets, rows, tables)}
    assert found[5]["text"] == f"é [secret] {prose(5, 30)}" and found[5]["n_chars"] == len(found[5]["text"])
    assert all(tuple(found[r[0]]) == r for r in rows if r[0] != 5)
    docs = spark.createDataFrame(rows, SCHEMA).drop("n_chars")
    assert corpus_pipeline.mask_secrets(spark, docs, tables).columns == docs.columns


def test_mixture_repeats_within_the_cap(spark, rows, tables):
    found = Counter(map(tuple, kept(spark, corpus_pipeline.mix_sources, rows, tables)))
    times = Counter(rows)
    assert set(found) <= set(rows) and all(n <= 3 * times[r] for r, n in found.items())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_whole_run(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near duplicates", "secrets", "source mixture", "packing"]
    assert pieces and not {r["doc_id"] for r in pieces} & {4, *range(12, 130, 3)}
    used = Counter()
    for r in pieces:
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 4096
