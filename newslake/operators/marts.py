"""Gold marts over Silver.

Each mart is a grouped aggregate that Spark plans as a partial aggregate
before the shuffle and a final one after it, so a hot source or hour costs no
more than any other group. Sorting is left to readers: a stored table carries
no order, and a sort before a write only adds a range shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.schemas import DASHBOARD_RENAMES

# Decimal places of mean sentiment in the marts.
MEAN_DECIMALS = 4


def mean_score(score: Column | str = "sentiment_score") -> Column:
    """Mean of FLOAT scores taken as DOUBLE, rounded half away from zero."""
    c = F.col(score) if isinstance(score, str) else score
    return F.round(F.avg(c.cast("double")), MEAN_DECIMALS)


def sentiment_by_source(silver: DataFrame) -> DataFrame:
    """Article count and mean score per source and label; NULL source left out."""
    return (
        silver.where(F.col("source_name").isNotNull())
        .groupBy("source_name", "sentiment_label")
        .agg(F.count(F.lit(1)).alias("total_artigos"), mean_score().alias("media_sentimento_score"))
    )


def sentiment_by_time(silver: DataFrame) -> DataFrame:
    """Article count and mean score per weekday and hour, weeks pooled."""
    return (
        silver.where(F.col("published_hour").isNotNull())
        .groupBy("published_day_of_week", "published_hour")
        .agg(
            F.count(F.lit(1)).alias("total_artigos_por_hora"),
            mean_score().alias("media_sentimento_horario"),
        )
    )


def source_by_hour(silver: DataFrame) -> DataFrame:
    """Article count and mean score per source and hour; NULL source kept."""
    return (
        silver.where(F.col("published_hour").isNotNull())
        .groupBy("source_name", "published_hour")
        .agg(
            F.count(F.lit(1)).alias("total_artigos_combinados"),
            mean_score().alias("media_sentimento_combinado"),
        )
    )


MART_KEYS = ["source_name", "sentiment_label", "published_day_of_week", "published_hour"]


def sentiment_mart_groups(silver: DataFrame) -> DataFrame:
    """One aggregate over the three grouping sets of the sentiment marts:
    (source, label), (weekday, hour) and (source, hour). Each Silver row is
    expanded three times before the partial aggregate, so one scan feeds all
    three marts and the shuffle still carries one row per group and task.
    The result has one row per group, so it is small enough to cache."""
    sets = [
        ["source_name", "sentiment_label"],
        ["published_day_of_week", "published_hour"],
        ["source_name", "published_hour"],
    ]
    return silver.select(*MART_KEYS, "sentiment_score").groupingSets(sets, *MART_KEYS).agg(
        F.count(F.lit(1)).alias("n"), mean_score().alias("mean"), F.grouping_id().alias("__gid")
    )


def sentiment_marts(silver: DataFrame | None = None, groups: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three aggregate marts, split from ``sentiment_mart_groups`` by
    ``grouping_id`` and filtered as each mart requires (known source; known
    hour). Equal to ``sentiment_by_source``, ``sentiment_by_time`` and
    ``source_by_hour``."""
    agg = groups if groups is not None else sentiment_mart_groups(silver)
    gid = {
        # grouping_id sets a bit for each key left out of the set, in key order.
        "by_source": 0b0011,
        "by_time": 0b1100,
        "by_hour": 0b0110,
    }
    return {
        "by_source": agg.where((F.col("__gid") == gid["by_source"]) & F.col("source_name").isNotNull()).select(
            "source_name", "sentiment_label", F.col("n").alias("total_artigos"), F.col("mean").alias("media_sentimento_score")
        ),
        "by_time": agg.where((F.col("__gid") == gid["by_time"]) & F.col("published_hour").isNotNull()).select(
            "published_day_of_week", "published_hour", F.col("n").alias("total_artigos_por_hora"),
            F.col("mean").alias("media_sentimento_horario"),
        ),
        "by_hour": agg.where((F.col("__gid") == gid["by_hour"]) & F.col("published_hour").isNotNull()).select(
            "source_name", "published_hour", F.col("n").alias("total_artigos_combinados"),
            F.col("mean").alias("media_sentimento_combinado"),
        ),
    }


def dashboard_view(silver: DataFrame) -> DataFrame:
    """Every titled Silver row (empty titles kept) with dashboard column names."""
    return silver.where(F.col("title").isNotNull()).select(
        *[F.col(src).alias(dst) for src, dst in DASHBOARD_RENAMES]
    )


# Columns that order dashboard rows published at the same instant, after
# the url, so that the top rows are the same on every run.
DASHBOARD_TIE_BREAK = ["artigo_titulo", "artigo_descricao", "fonte_nome", "autor", "artigo_conteudo_bruto",
                       "atraso_ingestao_seg"]


def dashboard_top5(dashboard: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently published dashboard rows, NULL dates last;
    rows published at the same instant are ordered by url, then by the
    other columns, so the result is reproducible.

    ``orderBy`` directly followed by ``limit`` plans as a top-k
    (``TakeOrderedAndProject``): each task keeps its best ``n`` rows and no
    full sort or range shuffle takes place.
    """
    order = [F.col("data_publicacao").desc_nulls_last(), F.col("link_original").asc_nulls_last()] + [
        F.col(c).asc() for c in DASHBOARD_TIE_BREAK
    ]
    top = dashboard.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[dst for _, dst in DASHBOARD_RENAMES])


def sentiment_by_time_filled(silver: DataFrame) -> DataFrame:
    """The full 7 x 24 weekday-by-hour grid; empty cells count 0 with NULL mean.

    The 168 cells are generated from one range, and the aggregate (at most
    168 rows) is joined to it.
    """
    cell = F.col("id")
    grid = silver.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        (F.floor(cell / 24) + 1).cast("int").alias("published_day_of_week"),
        F.pmod(cell, F.lit(24)).cast("int").alias("published_hour"),
    )
    counts = (
        silver.where(F.col("published_hour").isNotNull())
        .groupBy("published_day_of_week", "published_hour")
        .agg(F.count(F.lit(1)).alias("articles"), mean_score().alias("mean_score"))
    )
    return grid.join(counts, ["published_day_of_week", "published_hour"], "left").select(
        "published_day_of_week",
        "published_hour",
        F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles"),
        "mean_score",
    )


def latest_by_source(silver: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest dated rows of every source, ties broken by url (then
    title and label, so the result is reproducible).

    Spark plans ``row_number() <= n`` over a partition as a per-group limit
    (``WindowGroupLimit``) applied before the shuffle as well as after it, so
    even a source holding a third of all rows ships only ``n`` rows per task.
    """
    w = Window.partitionBy("source_name").orderBy(
        F.col("published_at").desc(), F.col("url").asc_nulls_last(), F.col("title").asc(),
        F.col("sentiment_label").asc(),
    )
    return (
        silver.where(F.col("source_name").isNotNull() & F.col("published_at").isNotNull())
        .select("source_name", "published_at", "url", "title", "sentiment_label")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("source_name", "rank", "published_at", "url", "title", "sentiment_label")
    )
