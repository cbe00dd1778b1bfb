"""Topics and volume forecasts: the trend and predictive analysis of Gold.

Topics come from Spark ML's LDA over keyword tokens of title and
description; forecasts from a seasonal mean of each outlet's recent same
weekdays, computed over one row per outlet and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.text import keyword_tokens
from newslake.functions.times import utc_date

# Topic model size and training settings. Words are counted in hash buckets, so
# the model has a fixed size and no word is left out.
TOPICS = 12
WORD_BUCKETS = 16_384
LDA_ITERATIONS = 10
TOPIC_TERMS = 8


def word_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")


def topic_clusters(silver: DataFrame, stop_words: list[str], k: int = TOPICS, seed: int = 7) -> DataFrame:
    """``url, published_at, source_name, topic, topic_weight, topic_terms``
    for every Silver row with text: its most likely LDA topic and that
    topic's top terms.

    Every article takes part in every iteration. A topic's terms are the most
    frequent words of its heaviest hash buckets."""
    text = F.concat_ws(" ", F.col("title"), F.col("description"))
    docs = silver.select(
        "url", "published_at", "source_name", keyword_tokens(text, stop_words).alias("tokens")
    ).where(F.size("tokens") > 0).withColumn("buckets", F.transform("tokens", lambda w: word_bucket(w).cast("string")))
    counter = CountVectorizerModel.from_vocabulary([str(i) for i in range(WORD_BUCKETS)], "buckets", "counts")
    counted = counter.transform(docs).drop("buckets").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lda = LDA(k=k, maxIter=LDA_ITERATIONS, seed=seed, featuresCol="counts", optimizer="online", subsamplingRate=1.0)
        model = lda.fit(counted)
    finally:
        counted.unpersist()
    words = docs.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = words.groupBy(word_bucket(F.col("word")).alias("bucket")).agg(F.max_by("word", F.struct("n", "word")).alias("word"))
    top = model.describeTopics(TOPIC_TERMS).select("topic", F.posexplode("termIndices").alias("rank", "bucket"))
    terms = top.join(words, "bucket").groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda t: t["word"]).alias("topic_terms"))
    dist = vector_to_array(F.col("topicDistribution"))
    assigned = model.transform(counted).select(
        "url", "published_at", "source_name", F.array_max(dist).alias("topic_weight"),
        (F.array_position(dist, F.array_max(dist)) - 1).cast("int").alias("topic"),
    )
    # One row for each of the k topics.
    return assigned.join(F.broadcast(terms), "topic", "left").select(
        "url", "published_at", "source_name", "topic", "topic_weight", "topic_terms"
    )


def daily_counts(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("source_name").isNotNull() & F.col("published_at").isNotNull())
        .groupBy("source_name", utc_date(F.col("published_at")).alias("pub_date"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def volume_forecast(
    silver: DataFrame, start: dt.date, horizon_days: int = 14, outlets: int = 20, weeks: int = 4
) -> DataFrame:
    """Daily article forecasts per major outlet for ``horizon_days`` from
    ``start``, from data before ``start`` only.

    The ``outlets`` outlets with most articles are kept (a top-k). Each
    outlet gets a dense calendar (empty days count 0); the forecast for a
    day is the mean of the same weekday over the last ``weeks`` weeks
    before ``start``, which smooths day-to-day noise that repeating last
    week would carry over.
    """
    daily = daily_counts(silver)
    top = (
        daily.groupBy("source_name").agg(F.sum("articles").alias("__total"))
        .orderBy(F.col("__total").desc(), F.col("source_name"))
        .limit(outlets)
        .select("source_name")
    )
    first_hist = F.lit(start - dt.timedelta(days=7 * weeks))
    history = (
        top.select("source_name", F.explode(F.sequence(first_hist, F.lit(start - dt.timedelta(days=1)))).alias("pub_date"))
        .join(daily, ["source_name", "pub_date"], "left")
        .select("source_name", "pub_date", F.coalesce("articles", F.lit(0)).alias("articles"))
        .withColumn("__dow", F.dayofweek("pub_date"))
    )
    profile = history.groupBy("source_name", "__dow").agg(F.avg("articles").alias("forecast"))
    horizon = top.select(
        "source_name",
        F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=horizon_days - 1)))).alias("pub_date"),
    ).withColumn("__dow", F.dayofweek("pub_date"))
    return horizon.join(profile, ["source_name", "__dow"], "left").select(
        "source_name", "pub_date", F.greatest(F.coalesce("forecast", F.lit(0.0)), F.lit(0.0)).cast("double").alias("forecast")
    )
