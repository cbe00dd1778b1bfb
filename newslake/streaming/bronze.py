"""Landing folder of JSON articles to the append-only Bronze table.

The file source reads JSON Lines under a fixed schema: undeclared fields are
dropped, missing ones are NULL, a line that does not parse becomes one
all-NULL row, a field of the wrong type is NULL while the rest is kept, and
a declared string takes any other value's JSON text. Every row of a
micro-batch gets the same ``ingestion_tms``.

The checkpoint records which files were read, so a rerun adds nothing and a
rewritten file is never read again; ``max_file_age`` is kept long so that
this holds however late a rewrite comes.

A backlog of small files takes many micro-batches, so what each one costs
besides its rows decides how long the ingest runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslake.schemas import ARTICLE, ARTICLE_FIELDS, BRONZE
from newslake.sources import storage

# Files per micro-batch and how long a read file is remembered.
MAX_FILES_PER_TRIGGER = 5
MAX_FILE_AGE = "36500d"

# One task reads the small files of a micro-batch and writes one Bronze file;
# files beyond spark.sql.files.maxPartitionBytes are still split among tasks.
# Generated code would hold the batch's stamp, so each batch would compile its own.
SMALL_BATCHES = {"spark.sql.files.minPartitionNum": "1", "spark.sql.codegen.wholeStage": "false"}
# On a local or mounted disk the default way to write the stream's logs takes
# about four times as long. This one too writes a file aside and renames it.
LOCAL_LOGS = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


def _session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session of its own with the settings of ``spark``, and ``settings``
    where that one has none."""
    own, given = spark.newSession(), spark.conf.getAll
    for name, value in given.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    for name, value in settings.items():
        if name not in given:
            own.conf.set(name, value)
    return own


def start_bronze_ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    max_file_age: str = MAX_FILE_AGE,
) -> StreamingQuery:
    """Start draining the landing folder into Bronze; the query stops by
    itself once every file present at start has been read."""
    local = storage.is_local(checkpoint_dir) and storage.is_local(bronze_dir)
    session = _session_with(spark, SMALL_BATCHES | (LOCAL_LOGS if local else {}))
    raw = (
        session.readStream.schema(ARTICLE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", max_file_age)
        .option("recursiveFileLookup", "true")
        .json(landing_dir)
    )
    bronze = raw.select(*ARTICLE_FIELDS, F.current_timestamp().alias("ingestion_tms"))
    return (
        bronze.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(bronze_dir)
    )


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> None:
    """Drain the landing folder into Bronze and wait until it is done."""
    start_bronze_ingest(spark, landing_dir, bronze_dir, checkpoint_dir, max_files_per_trigger).awaitTermination()


def read_bronze(spark: SparkSession, bronze_dir: str):
    """Bronze as a batch table (through the sink's log of committed files)."""
    return spark.read.schema(BRONZE).parquet(bronze_dir)
