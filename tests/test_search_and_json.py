import json
import os

import pytest

from newslake.plans import search


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_json_round_trip_holds_on_every_row(spark, tables_dir):
    rows = search.json_round_trip(spark, tables_dir).collect()
    assert rows and all(r["same"] for r in rows)
    keys = {"source", "author", "title", "description", "url", "publishedAt", "content"}
    assert all(set(json.loads(r["json"])) == keys for r in rows)


def test_landing_files_hold_each_article_and_keep_existing_files(spark, tables_dir, workdir):
    landing = os.path.join(workdir, "landing")
    records = search.unpack_search_responses(spark, tables_dir).collect()
    first = records[0]
    kept_name = f"run={first['response_id']}/article_{first['position']}_" + (
        first["published_at_text"].replace(":", "-") if first["published_at_text"] is not None else "null"
    ) + ".json"
    os.makedirs(os.path.dirname(os.path.join(landing, kept_name)), exist_ok=True)
    with open(os.path.join(landing, kept_name), "w") as f:
        f.write("already here")
    written = search.land_articles_json(spark, tables_dir, landing).collect()
    assert len(written) == len(records) == len({r["file_name"] for r in written})
    by_key = {(r["response_id"], r["position"]): r for r in records}
    for w in written:
        path = os.path.join(landing, w["file_name"])
        text = open(path, encoding="utf-8").read()
        if w["file_name"] == kept_name:
            assert text == "already here"
            continue
        assert "\n" not in text
        body = json.loads(text)
        r = by_key[(w["response_id"], w["position"])]
        assert (body["title"], body["url"], body["publishedAt"], body["content"]) == (
            r["title"], r["url"], r["published_at_text"], r["content"]
        )
        assert body["source"] is None or body["source"] == {"id": r["source_id"], "name": r["source_name"]}
