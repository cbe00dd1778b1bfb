"""Editor labels: agreement, consensus and a learned sentiment classifier.

The classifier is a Spark ML pipeline that calibrates the lexicon to the
editors: the lexicon's score and label of each description are the
features of a multinomial logistic regression fitted on editor labels.
Hashed description words were tried as extra features and lowered held-out
accuracy on the few hundred labels available, so they are left out.
Training and scoring run distributed; only the fitted coefficients live on
the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.text import strip

# Labels a model may predict.
MODEL_LABELS = ["Positivo", "Negativo", "Neutro"]

# Regularisation of the classifier.
REG_PARAM = 0.01


def label_consensus(labels: DataFrame) -> DataFrame:
    """Per url: label rows, distinct annotators, whether all agree and on what."""
    return labels.groupBy("url").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_distinct("annotator_id").alias("annotators"),
        (F.min("label") == F.max("label")).alias("agreed"),
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("consensus"),
    )


def label_agreement(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts of editor label against lexicon label, pairing every
    label row with every Silver row of the same url."""
    return (
        labels.select("url", F.col("label").alias("editor_label"))
        .join(silver.select("url", F.col("sentiment_label").alias("lexicon_label")), "url")
        .groupBy("editor_label", "lexicon_label")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def has_text(col: str) -> Column:
    return F.col(col).isNotNull() & (strip(F.col(col)) != "")


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("lexicon_score", F.col("sentiment_score").cast("double"))


def fit_sentiment_model(training: DataFrame) -> PipelineModel:
    """Fit on rows with ``description``, ``sentiment_score``,
    ``sentiment_label`` (the lexicon's) and the editor ``label``."""
    stages = [
        StringIndexer(inputCol="sentiment_label", outputCol="lexicon_idx", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="lexicon_idx", outputCol="lexicon_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["lexicon_vec", "lexicon_score"], outputCol="features"),
        StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                           regParam=REG_PARAM, maxIter=200),
    ]
    return Pipeline(stages=stages).fit(_features(training))


def predict_sentiment(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``predicted_label`` for every row (the label column is not needed)."""
    label_indexer = model.stages[3]
    scored = model.transform(_features(rows).withColumn("label", F.lit(MODEL_LABELS[0])))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_indexer.labels)
    return to_label.transform(scored)


def sentiment_model(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on editor labels joined to Silver descriptions and label every
    keyed Silver article that has a description."""
    described = silver.where(has_text("description"))
    training = labels.select("url", "label").join(described, "url")
    model = fit_sentiment_model(training)
    targets = described.where(F.col("url").isNotNull() & F.col("published_at").isNotNull())
    return predict_sentiment(model, targets).select("url", "published_at", "predicted_label")
