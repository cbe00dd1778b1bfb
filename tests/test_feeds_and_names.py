"""A second feed into Silver, live trends, and tables read by name."""

import datetime as dt

import pytest
from newslake.streaming.tables import NamedTable

DAY = "2025-03-02T10:00:00Z"


def at(hours):
    return dt.datetime(2025, 3, 3) + dt.timedelta(hours=hours)


@pytest.fixture()
def database(spark, workdir):
    name = "names_" + workdir.rsplit("-", 1)[1].lower()
    spark.sql(f"CREATE DATABASE {name} LOCATION '{workdir}/{name}'")
    return name


def test_names_move_to_whole_new_versions(spark, workdir, database):
    table = NamedTable(spark, f"{database}.t", f"{workdir}/t")
    assert table.publish(spark.range(3)) == 3
    before = spark.table(f"{database}.t")
    assert table.publish(spark.range(5)) == 5 and before.count() == 3
    assert spark.sql(f"SELECT count(*) FROM {database}.t").first()[0] == 5
    table.publish(spark.range(2).withColumnRenamed("id", "other"))
    assert spark.table(f"{database}.t").columns == ["other"]
    spark.range(1).write.saveAsTable(f"{database}.managed")
    with pytest.raises(ValueError):
        NamedTable(spark, f"{database}.managed", f"{workdir}/m").publish(spark.range(1))
