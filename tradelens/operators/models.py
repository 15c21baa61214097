"""Learned classifiers over goods descriptions, and a monthly value forecast.

The classifiers use only the description text. Training data is reduced to
one row per distinct (description, label) with its line count as the sample
weight, so the model sees the same evidence as training on every line while
the training set grows with distinct texts, not with lines. Predictions are
made once per distinct description and joined back to the lines.

Evaluation holds out one fifth of the distinct descriptions, chosen by a
hash of the raw text, so every copy of a held-out text stays out of training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import period_key
from tradelens.functions.missing import present_text
from tradelens.functions.rules import DEFAULT_RULES, first_rule
from tradelens.functions.tariff import DISTILLED, FERMENTED, tariff_category
from tradelens.functions.text import normalize_text
from tradelens.operators.trends import monthly_trend_filled
from tradelens.session import scratch_path

HOLDOUT_BUCKETS = 5
FEATURES = 1 << 13
TOLERANCE = 1e-3  # relative change of the loss at which training ends, after some tens of rounds
ENOUGH_ROUNDS = 10_000  # never reached


def _holdout(text_col: str = "product_raw"):
    """True for the fixed fifth of distinct descriptions kept out of training."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), F.lit(HOLDOUT_BUCKETS)) == 0


def _text_features() -> list:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}%]+")
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern=".", gaps=False, minTokenLength=1)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=FEATURES)
    tf_tri = HashingTF(inputCol="trigrams", outputCol="tf_tri", numFeatures=FEATURES)
    assemble = VectorAssembler(inputCols=["tf_words", "tf_tri"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features")
    return [words, chars, trigrams, tf_words, tf_tri, assemble, idf]


def _descriptions(lines: DataFrame, label: "F.Column") -> DataFrame:
    """Distinct (raw text, label) with weight = lines, and normalized text for features."""
    c = lines.where(F.col("product_raw").isNotNull()).withColumn("label_text", label)
    d = c.groupBy("product_raw", "label_text").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return d.withColumn("text", normalize_text("product_raw")).withColumn("held_out", _holdout())


def _fit(train: DataFrame):
    """Fit text features and a weighted logistic regression until it converges; returns (model, label names)."""
    train = train.persist()
    try:
        if train.isEmpty():
            raise ValueError("no labelled descriptions to learn from")
        indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(train)
        lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                maxIter=ENOUGH_ROUNDS, tol=TOLERANCE, regParam=1e-4, elasticNetParam=0.0)
        model = Pipeline(stages=_text_features() + [lr]).fit(indexer.transform(train))
    finally:
        train.unpersist()
    # A fitted classifier holds on to its session, which tasks can't always be sent; a stored one doesn't.
    path = scratch_path(train.sparkSession, "classifier")
    model.stages[-1].save(path)
    return PipelineModel([*model.stages[:-1], LogisticRegressionModel.load(path)]), list(indexer.labels)


def _predicted_text(fitted, frame: DataFrame) -> DataFrame:
    model, labels = fitted
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(float(i)), F.lit(lab))])
    return model.transform(frame).withColumn("predicted", mapping[F.col("prediction")])


def _accuracy(scored: DataFrame) -> DataFrame:
    hit = F.when(F.col("predicted") == F.col("label_text"), F.col("weight")).otherwise(0.0)
    return scored.groupBy(F.when(F.col("held_out"), "held_out").otherwise("training").alias("split")).agg(
        F.sum("weight").cast("long").alias("rows"), (F.sum(hit) / F.sum("weight")).alias("accuracy"))


def train_category_model(lines: DataFrame):
    """Fit fermented-vs-distilled from description text; returns (model, accuracy by split)."""
    cat = tariff_category("tariff_code")
    labelled = _descriptions(lines, F.when(cat.isin(FERMENTED, DISTILLED), cat)).where(
        F.col("label_text").isNotNull())
    model = _fit(labelled.where(~F.col("held_out")))
    return model, _accuracy(_predicted_text(model, labelled))


def product_category_model(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictions, accuracy): the category of every line with a description, and how often the model is right.

    Predictions are (export_id, row_no, predicted); accuracy is by split, ``held_out`` or ``training``.
    """
    model, accuracy = train_category_model(lines)
    texts = lines.where(F.col("product_raw").isNotNull()).select("product_raw").distinct() \
        .withColumn("text", normalize_text("product_raw"))
    # Stored first, so that the join can split a description that many lines share.
    path = scratch_path(lines.sparkSession, "predicted-categories")
    _predicted_text(model, texts).select("product_raw", "predicted").write.parquet(path)
    predicted = lines.sparkSession.read.schema("product_raw string, predicted string").parquet(path)
    return lines.where(F.col("product_raw").isNotNull()).join(predicted, "product_raw").select(
        "export_id", "row_no", "predicted"), accuracy


def train_label_model(lines: DataFrame, rules=DEFAULT_RULES):
    """Fit rule labels from description text on descriptions some rule catches."""
    rule_label = first_rule(normalize_text("product_raw"), rules, value="label")
    labelled = _descriptions(lines, rule_label).where(F.col("label_text").isNotNull())
    model = _fit(labelled.where(~F.col("held_out")))
    return model, _accuracy(_predicted_text(model, labelled))


def product_label_model(lines: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Suggested label for each description no rule catches, with its confidence and line count.

    Missing descriptions have no text to judge and get no suggestion.
    """
    model, _ = train_label_model(lines, rules)
    missed = lines.where(present_text("product_raw").isNotNull()).withColumn("_n", normalize_text("product_raw")).where(first_rule("_n", rules).isNull())
    texts = missed.groupBy("product_raw").agg(F.count(F.lit(1)).cast("long").alias("rows")) \
        .withColumn("text", normalize_text("product_raw"))
    scored = _predicted_text(model, texts)
    return scored.select(
        "product_raw", "text", F.col("predicted").alias("suggested_label"),
        F.array_max(vector_to_array("probability")).alias("confidence"), "rows")


FORECAST_HORIZON = 6


def value_forecast(history: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Forecast the months after a monthly history (category, year, month, value).

    A month's usual value is the category's mean plus the mean distance of its
    month of the year from it. What the latest month lies above or below its
    usual value fades with every month ahead, by the factor at which such
    distances carried over so far. Built-in aggregates over one row per month
    give all of this for a history of any length: without earlier months to
    learn from, there is no season and nothing carries over.
    """
    at = F.col("year") * 12 + F.col("month") - 1
    h = history.select("category", at.alias("at"), (at % 12).alias("of_year"), "value")
    months = Window.partitionBy("category").orderBy("at")
    usual = h.withColumn("usual", F.avg("value").over(Window.partitionBy("category", "of_year")))
    off = usual.withColumn("off", F.col("value") - F.col("usual")).withColumn("off_before", F.lag("off").over(months))
    level = off.groupBy("category").agg(
        F.avg("value").alias("mean"), F.max("at").alias("last"), F.max_by("off", "at").alias("last_off"),
        F.least(F.greatest(F.coalesce(F.regr_slope("off", "off_before"), F.lit(0.0)), F.lit(-1.0)), F.lit(1.0)).alias("carried"),
        F.count(F.lit(1)).cast("int").alias("fitted_months"))
    ahead = level.withColumn("at", F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon))).withColumn("of_year", F.col("at") % 12)
    year, month = F.floor(F.col("at") / 12).cast("int"), (F.col("of_year") + 1).cast("int")
    forecast = F.coalesce("usual", "mean") + F.pow("carried", F.col("at") - F.col("last")) * F.col("last_off")
    return ahead.join(usual.select("category", "of_year", "usual").distinct(), ["category", "of_year"], "left").select(
        "category", year.alias("year"), month.alias("month"), period_key(year, month).alias("period"), forecast.alias("forecast"), "fitted_months")


def monthly_value_forecast(lines: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Next ``horizon`` months of value per category from the gap-filled monthly series."""
    return value_forecast(monthly_trend_filled(lines), horizon)
