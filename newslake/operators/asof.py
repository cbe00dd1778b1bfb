"""Figures as they were known at an earlier time.

Every delivery keeps its stamp in Bronze, so the state at any instant can be
computed again, whatever has arrived since: an article is known from its first
delivery on, as its newest delivery before that instant described it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.sentiment import Lexicon
from newslake.functions.times import utc_date
from newslake.operators.dedupe import has_key
from newslake.operators.history import KEY, article_history, keyed_deliveries
from newslake.operators.marts import MEAN_DECIMALS
from newslake.operators.sentiment import with_sentiment

# Scores are summed as exact decimals, so that what leaves a window cancels out.
EXACT = "decimal(38,18)"


def monthly_restatement(bronze: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Each outlet's articles and mean score of a publication month, as known
    at the end of that month (``first_...``) and after all deliveries.

    A correction can move an article to another outlet: it then counts for the
    old one at month end and for the new one now. Rows without a full key or an
    outlet name count nowhere."""
    rows = with_sentiment(keyed_deliveries(bronze, ["source_name", "description"]), "description", lexicon)
    state = F.struct("ingestion_tms", "source_name", "sentiment_score")
    next_month = F.add_months(F.trunc(utc_date("published_at"), "month"), 1)
    in_time = F.col("ingestion_tms") < F.timestamp_seconds(F.unix_date(next_month).cast("bigint") * 86400)
    known = rows.groupBy(*KEY).agg(F.max(F.when(in_time, state)).alias("then"), F.max(state).alias("now"))
    states = F.array(*[F.struct(F.lit(name).alias("as_of"), F.col(name).alias("state")) for name in ("then", "now")])
    counted = known.select(F.date_format(utc_date("published_at"), "yyyy-MM").alias("pub_month"), F.inline(states))

    def figures(as_of: str, prefix: str) -> list:
        score = F.when(F.col("as_of") == as_of, F.col("state.sentiment_score").cast("double"))
        return [F.count_if(F.col("as_of") == as_of).alias(f"{prefix}articles"),
                F.round(F.avg(score), MEAN_DECIMALS).alias(f"{prefix}mean_score")]

    named = counted.where(F.col("state.source_name").isNotNull())
    return named.groupBy(F.col("state.source_name").alias("source_name"), "pub_month").agg(
        *figures("then", "first_"), *figures("now", ""))


def _sums_before(changes: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """For each point (``keys`` and ``at``), the sums of ``n`` and ``score`` over
    the changes of its keys before that time; rows with a NULL key have none.

    Running sums are taken within a day, on top of one row for each earlier
    day, so a busy outlet is spread over as many tasks as it has days."""
    summed = changes.groupBy(*keys, "at").agg(F.sum("n").alias("n"), F.sum("score").cast(EXACT).alias("score"))
    asked = points.select(*keys, "at").distinct().withColumn("asked", F.lit(True))
    rows = summed.withColumn("asked", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    rows = rows.where(has_key(keys)).withColumn("day", utc_date("at"))

    by_day = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("score").cast(EXACT).alias("score"))
    days = days.select(*keys, "day", *[F.sum(c).over(by_day).alias(f"earlier_{c}") for c in ("n", "score")])
    # A point comes before the changes of its own instant.
    in_day = Window.partitionBy(*keys, "day").orderBy("at", F.desc("asked"))
    running = rows.select(*keys, "day", "at", "asked", *[F.sum(c).over(in_day).alias(c) for c in ("n", "score")])
    total = lambda c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"earlier_{c}"), F.lit(0))
    return running.where("asked").join(days, [*keys, "day"]).select(*keys, "at", total("n").alias("n"), total("score").alias("score"))


def feature_table(articles: DataFrame, bronze: DataFrame, lexicon: Lexicon | DataFrame, days: int = 28) -> DataFrame:
    """Training rows for ``articles`` (``url, published_at, source_name, author,
    label``) with their outlet's history of the ``days`` before publication, as
    known at publication: articles, their mean score, and those by the same
    author. Nothing delivered at or after that time has an influence.

    A version of an earlier article belongs to the history of whatever its
    outlet publishes while the version is current and young enough. It enters
    the outlet's running sums at the start of that span and leaves them at its
    end, so no article is joined with its whole history."""
    versions = with_sentiment(article_history(bronze, ["source_name", "author", "description"]), "description", lexicon)
    start = F.greatest("published_at", "valid_from")
    end = F.least(F.col("published_at") + F.make_interval(hours=F.lit(24 * days)), "valid_to")
    score = F.col("sentiment_score").cast("double").cast(EXACT)
    spans = versions.where(start < end).select("source_name", "author", F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("n"), score.alias("score")),
        F.struct(end.alias("at"), F.lit(-1).alias("n"), (-score).alias("score")))))

    points = articles.withColumn("at", F.col("published_at"))
    outlet = _sums_before(spans, points, ["source_name"])
    author = _sums_before(spans, points, ["source_name", "author"]).withColumnRenamed("n", "by_author").drop("score")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return points.join(outlet, ["source_name", "at"], "left").join(author, ["source_name", "author", "at"], "left").select(
        "url", "published_at", "label", count("n").alias("source_articles"),
        F.when(F.col("n") > 0, F.col("score").cast("double") / F.col("n")).alias("source_mean_score"),
        count("by_author").alias("author_articles"))
