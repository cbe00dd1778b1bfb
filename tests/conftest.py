import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from newslake.schemas import BRONZE


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("newslake-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newslake-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def workdir(spark):
    from newslake.workspace import shared_root

    base = shared_root(spark)
    base = base[len("file:"):] if base.startswith("file:") else base
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="case-", dir=base)


# A small sentiment lexicon invented for the tests (not a usable model).
TEST_POLAR = {
    "bom": 70, "ótimo": 100, "razoável": 10, "ruim": -70, "good": 70, "great": 80, "best": 100,
    "fair": 10, "dull": -10, "bad": -70, "stupid": -80, "terrible": -100,
}
TEST_NEGATORS = ["não", "nunca", "not", "never"]
TEST_STOP_WORDS = ["que", "com", "para", "e", "de", "o", "a", "da", "do", "em"]


@pytest.fixture(scope="session")
def lexicon_df(spark):
    rows = [(w, p, "polar", "pt") for w, p in TEST_POLAR.items()] + [(w, None, "negator", "pt") for w in TEST_NEGATORS]
    return spark.createDataFrame(rows, "word string, polarity int, kind string, lang string")


@pytest.fixture(scope="session")
def lexicon(lexicon_df):
    from newslake.functions.sentiment import Lexicon

    return Lexicon.from_table(lexicon_df)


STAMP = dt.datetime(2025, 3, 3, 12, 0, 0)


def bronze_row(source=None, author=None, title=None, description=None, url=None, published=None,
               content=None, stamp=STAMP):
    return ((source,) if source is not None else None, author, title, description, url, published, content, stamp)


@pytest.fixture(scope="session")
def bronze_df(spark):
    def make(rows):
        return spark.createDataFrame(rows, BRONZE)

    return make


# Edge-case articles made up for the tests: id, source, title, description,
# url, publishedAt, body length.
EDGE_ARTICLES = [
    (1, "Alfa", "Chip novo: chip rápido para nuvem", "resultado bom", "u1", "2025-03-02T10:00:00Z", 499),
    (2, "Alfa", "Inovação e educação", "não bom", "u2", "2025-03-02T10:59:59Z", 500),
    (3, "Beta", "zeta beta alfa gama delta omega omega", "bom mas ruim", "u3", "2025-03-02T23:30:00-03:00", 1500),
    (4, "Beta", "web3 foo_bar guarda-chuva 5G", "razoável", "u4", "2025-03-01T00:00:00Z", 1501),
    (5, None, "", "", "u5", "2025-03-03T12:00:30Z", 0),
    (6, "Alfa", None, None, "u6", "ontem", None),
    (7, "Alfa", "que com para", " ", None, "2025-03-02T10:30:00Z", 10),
    (8, "Alfa", "Dados DADOS rede", "ótimo", "u8", None, 20),
]


@pytest.fixture(scope="session")
def edge_bronze(spark, bronze_df):
    rows = []
    for _id, src, title, desc, url, pub, n in EDGE_ARTICLES:
        rows.append(bronze_row(src, None, title, desc, url, pub, None if n is None else "x" * n))
    return bronze_df(rows)
