"""Predict whether a modem becomes Critical the next day, using logistic regression on signal levels and recent drift."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.ratings import CRITICAL, OFFLINE, WARNING
from hfc_analytics.functions.values import clamp, all_not_null
from hfc_analytics.schemas import MODEM_DAY_KEYS

# Feature lookback window, excluding the current day.
HISTORY_DAYS = 7

_LABEL_COLUMN = "turned_critical"
_POLLS_PER_DAY = 96


def _daily_feature_columns() -> dict[str, Column]:
    """Return modem-day aggregates, bounded and near zero for a healthy modem so that nulls can be imputed as zero."""
    return {
        "cer": F.log1p(100 * clamp(F.max("cer_max"), 0, 100)),
        "ccer": F.log1p(clamp(F.max("ccer_max"), 0, 100)),
        "snr": clamp(F.min("snr_min"), 10, 50) - 35,
        "tx": clamp(F.max("tx_max"), 20, 65) - 44,
    }


def modem_features(classified: DataFrame) -> DataFrame:
    """Build the features and ``turned_critical`` label for each non-critical modem-day.

    Features use no future data. The label is null if the modem is not classified on the next day.
    """
    signal_features = _daily_feature_columns()
    modem_days = classified.groupBy(*MODEM_DAY_KEYS).agg(
        *(feature.alias(name) for name, feature in signal_features.items()),
        F.max("severity").alias("severity"),
        F.max("row_count").alias("channels"),
        F.log1p(clamp(F.max("reset_counts"), 0, 100)).alias("resets"),
        F.log1p(_POLLS_PER_DAY - clamp(F.min("online_count"), 0, _POLLS_PER_DAY)).alias(
            "missed_polls"
        ),
        F.unix_date("ptime").alias("day_number"),
    )
    modem_window = Window.partitionBy("cm_mac").orderBy("day_number")
    lookback_window = modem_window.rangeBetween(-HISTORY_DAYS, -1)
    previous_day_window = modem_window.rangeBetween(-1, -1)
    is_critical, is_warning = (
        (F.col("severity") == level).cast("int") for level in (CRITICAL, WARNING)
    )
    features = {
        **{
            name: F.col(name)
            for name in (*signal_features, "channels", "resets", "missed_polls")
        },
        **{
            f"{name}_drift": F.col(name) - F.avg(name).over(lookback_window)
            for name in signal_features
        },
        "warning": is_warning,
        "offline": F.col("severity") == OFFLINE,
        "critical_yesterday": F.max(is_critical).over(previous_day_window),
        "recently_critical": F.avg(is_critical).over(lookback_window),
        "recently_warning": F.avg(is_warning).over(lookback_window),
    }
    with_features = modem_days.select(
        *MODEM_DAY_KEYS,
        "severity",
        (F.max(is_critical).over(modem_window.rangeBetween(1, 1)) == 1).alias(
            _LABEL_COLUMN
        ),
        *(
            F.coalesce(feature.cast("double"), F.lit(0.0)).alias(name)
            for name, feature in features.items()
        ),
    )
    return with_features.filter(F.col("severity") != CRITICAL).drop("severity")


def train(features: DataFrame, cutoff_date: date) -> PipelineModel:
    """Fit the model on the modem-days whose label was known by ``cutoff_date``."""
    feature_names = features.drop(*MODEM_DAY_KEYS, _LABEL_COLUMN).columns
    labeled = features.filter(
        all_not_null(_LABEL_COLUMN) & (F.col("ptime") < cutoff_date)
    )
    examples = labeled.select(
        F.col(_LABEL_COLUMN).cast("double").alias("label"), *feature_names
    )
    # Laplace smoothing: one all-zero example per class keeps the fit defined when the training data lacks a class.
    class_labels = features.sparkSession.range(2, numPartitions=1)
    smoothing_examples = class_labels.select(
        F.col("id").cast("double"), *(F.lit(0.0).alias(name) for name in feature_names)
    )
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples.union(smoothing_examples))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each modem-day's predicted ``risk`` and its label. Scoring uses column expressions instead of ML vectors."""
    assembler, regression = model.stages
    weights = zip(
        assembler.getInputCols(),
        regression.coefficients.toArray().tolist(),
        strict=True,
    )
    log_odds = sum(
        (weight * F.col(name) for name, weight in weights), F.lit(regression.intercept)
    )
    return features.select(
        *MODEM_DAY_KEYS, (1 / (1 + F.exp(-log_odds))).alias("risk"), _LABEL_COLUMN
    )


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for labeled modem-days: count, mean risk, actual failure rate and ROC AUC."""
    labeled = scored.filter(all_not_null(_LABEL_COLUMN)).select(
        "risk", F.col(_LABEL_COLUMN).cast("double").alias("label")
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labeled)
    return labeled.agg(
        F.count("*").alias("modem_days"),
        F.avg("risk").alias("mean_risk"),
        F.avg("label").alias("failure_share"),
        F.when(F.min("label") < F.max("label"), roc_auc).alias("roc_area"),
    )
