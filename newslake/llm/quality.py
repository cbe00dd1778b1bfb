"""Document quality: fixed rules on word statistics and robust outliers.

Everything here is a DataFrame expression; texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.llm.text import words
from newslake.workspace import ensure_checkpoint_dir

# Words of a window whose repetition counts.
WINDOW = 8
# Smallest spread of each transformed statistic, so that a statistic that is
# the same in most documents of a group doesn't reject all others.
FLOORS = {"length": 1.0, "word_length": 0.1, "symbols": 0.5, "repeated_lines": 1.0, "repeated_words": 1.0}
# Squared distance beyond which a document is rejected, and the median of the
# chi-squared distribution for five statistics, to which distances are scaled.
CUTOFF, CHI2_MEDIAN = 100.0, 4.3515


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """Words in windows that occur twice or more, from the windows' hashes."""
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        near = lambda h, k: F.coalesce(F.get(s, k)["h"] == h, F.lit(False))
        return F.array_sort(F.transform(F.filter(s, lambda x, k: near(x["h"], k - 1) | near(x["h"], k + 1)), lambda x: x["i"]))

    step = lambda acc, i: F.struct(i.alias("last"), (acc["words"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("words"))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(_let(pairs, repeated), start, step, lambda acc: acc["words"])


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of each whole text: ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one) and ``n_repeat_words`` (words
    in windows of eight that occur twice or more). NULL counts as no text."""
    text = F.coalesce("text", F.lit("")).alias("text")
    step = docs.select("doc_id", "lang", "source", text, words(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = step.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    # The code of a window comes from those of its halves.
    for half in (1, 2, 4):
        step = step.withColumn("codes", F.zip_with("codes", F.slice("codes", half + 1, F.size("codes")), lambda a, b: F.xxhash64(a, b)))
    step = step.withColumn("windows", F.slice("codes", 1, F.greatest(F.size("codes") - (WINDOW - 1), F.lit(0)))).drop("codes")
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows"))).otherwise(0)
    return step.withColumn("n_repeat_words", repeats.cast("long")).drop("windows")


def _transformed() -> dict[str, Column]:
    """The statistics on scales where ordinary documents form one cloud."""
    n = F.greatest("n_words", F.lit(1))
    return {
        "length": F.log(n),
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / n),
        "symbols": F.log1p(1000 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "repeated_lines": F.log1p("n_dup_lines"),
        "repeated_words": F.log1p(100 * F.col("n_repeat_words") / n),
    }


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from ``center`` under ``cov``, by forward
    substitution through the covariance's Cholesky factor in column ``chol``."""
    z: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col("center")[i]
        z.append((rest - reduce(add, (F.col("chol")[i * len(names) + j] * z[j] for j in range(i)), F.lit(0.0))) / F.col("chol")[i * len(names) + i])
    return reduce(add, (x * x for x in z))


def _estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    """Center and Cholesky factor of the covariance of each group's rows."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    found = rows.groupBy("group").agg(
        F.array(*(F.avg(n) for n in names)).alias("center"),
        *(F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs),
    )
    for i, j in pairs:
        dot = reduce(add, (F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
        if i == j:
            found = found.withColumn(f"l{i}_{i}", F.sqrt(F.greatest(F.col(f"c{i}_{i}") - dot, F.lit(0.0)) + FLOORS[names[i]] ** 2))
        else:
            found = found.withColumn(f"l{i}_{j}", (F.col(f"c{i}_{j}") - dot) / F.col(f"l{j}_{j}"))
    factor = [F.col(f"l{i}_{j}") if j <= i else F.lit(0.0) for i in range(len(names)) for j in range(len(names))]
    return found.select("group", "center", F.array(*factor).alias("chol"))


def judged(docs: DataFrame, share: float = 0.75, steps: int = 3, cutoff: float = CUTOFF, min_group: int = 200) -> DataFrame:
    """The statistics with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 20 words, or more than 30% of the words in
    repeated windows. The others are compared with those of their language and
    source: the minimum covariance determinant is approached by ``steps``
    rounds that estimate center and covariance from the ``share`` of documents
    nearest to the last estimate, first to the medians. A document far out by
    its Mahalanobis distance is not kept.

    Groups of fewer than ``min_group`` documents are judged by their
    language's, and where that is small too, by the whole corpus. NULL
    languages and sources are groups of their own. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = list(FLOORS)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = statistics(docs).withColumn("base_failed", failed).withColumns(_transformed()).checkpoint()

    sizes = rows.where(~F.col("base_failed")).groupBy("lang", "source").count()
    of_lang = sizes.groupBy("lang").agg(F.sum("count").alias("in_lang"))
    same = F.col("a.lang").eqNullSafe(F.col("b.lang"))
    level = F.when(F.col("count") >= min_group, 0).when(F.col("in_lang") >= min_group, 1).otherwise(2)
    group = F.struct(level.alias("level"), F.when(level < 2, F.col("a.lang")).alias("lang"), F.when(level < 1, F.col("a.source")).alias("source"))
    groups = sizes.alias("a").join(of_lang.alias("b"), same).select("a.lang", "a.source", group.alias("group"))
    same = F.col("r.lang").eqNullSafe(F.col("g.lang")) & F.col("r.source").eqNullSafe(F.col("g.source"))
    rows = rows.alias("r").join(groups.alias("g"), same, "left").select("r.*", "g.group")
    good = rows.where(~F.col("base_failed"))

    quarters = good.groupBy("group").agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(n) for n in names))
    spread = [F.greatest((F.col(n)[2] - F.col(n)[0]) / 1.349, F.lit(FLOORS[n])) for n in names]
    diagonal = [spread[i] if i == j else F.lit(0.0) for i in range(len(names)) for j in range(len(names))]
    fitted = quarters.select("group", F.array(*(F.col(n)[1] for n in names)).alias("center"), F.array(*diagonal).alias("chol")).checkpoint()
    for _ in range(steps):
        near = good.join(fitted, "group").select("group", *names, _distance(names).alias("distance"))
        edge = near.groupBy("group").agg(F.percentile_approx("distance", share).alias("edge"))
        fitted = _estimates(near.join(edge, "group").where("distance <= edge"), names).checkpoint()
    middle = good.join(fitted, "group").groupBy("group").agg(F.percentile_approx(_distance(names), 0.5).alias("middle"))
    fitted = fitted.join(middle, "group")

    out = rows.join(fitted, "group", "left").withColumn(
        "distance", F.when(~F.col("base_failed"), _distance(names) * CHI2_MEDIAN / F.greatest("middle", F.lit(1.0))))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return out.select("doc_id", *counts, "base_failed", kept.alias("kept"), "distance")
