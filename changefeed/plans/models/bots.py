"""Predict an event's bot flag using logistic regression on event-level and account-level features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    length,
    lit,
    log,
    log1p,
    pmod,
    when,
)

from changefeed.functions.aggregates import sum_columns
from changefeed.functions.times import HOUR, MINUTE, period_index
from changefeed.operators.skew import join_groups
from changefeed.sources.scratch import materialize

# Message fields used to build the features, plus the bot flag used as the label.
INPUT_FIELDS = ("user", "comment", "event_type", "namespace_id", "minor", "bot")

NEUTRAL_PROBABILITY = 0.5

_FOLDS = (0, 1)
_BOT_NAME_PATTERN = r"(?i)bot(?![a-z])"
_IP_ADDRESS_PATTERN = r"\A(?:[0-9.]+|[0-9a-fA-F]*:[0-9a-fA-F:]+)\z"


def build_examples(events_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Build a feature array (``measures``) for each event. Only events logged at or before ``cutoff`` get a ``label``.

    Later events are marked ``is_later``. To prevent label leakage, their bot flags are moved to ``withheld`` before any
    features are computed.
    """
    bot_flag = col("bot").cast("double")
    is_training = col("logged_at") <= lit(cutoff)
    event_features = _event_features()
    event_features_df = materialize(
        events_df.select(
            "message_id",
            coalesce("user", lit("")).alias("user"),
            period_index("event_ts", MINUTE).alias("minute"),
            when(
                is_training, pmod(period_index("logged_at", HOUR), lit(len(_FOLDS)))
            ).alias("fold"),
            when(is_training, bot_flag).alias("label"),
            when(~is_training, bot_flag).alias("withheld"),
            *(
                coalesce(feature.cast("double"), lit(0.0)).alias(name)
                for name, feature in event_features.items()
            ),
        )
    )
    account_features_df = materialize(
        _aggregate_account_features(event_features_df, list(event_features))
    )
    account_features = [
        _out_of_fold_log_odds(),
        *map(col, ("volume", "pace", "has_bot_name", "is_address")),
    ]
    account_features += [col(f"usual_{name}") for name in event_features]
    # Zero out account features for events without a user, since those events don't belong to a single account.
    has_user = (col("user") != "").cast("double")
    feature_array = array(
        *event_features, *(feature * has_user for feature in account_features)
    )
    return join_groups(event_features_df, account_features_df, ["user"]).select(
        "message_id",
        "label",
        col("fold").isNull().alias("is_later"),
        "withheld",
        feature_array.alias("measures"),
    )


def train(examples_df: DataFrame, model_path: str) -> bool:
    """Fit and save a model on the labelled rows from :func:`build_examples`.

    Return False without training if either class is missing.
    """
    training_df = materialize(
        examples_df.filter(col("label").isNotNull()).select("label", "measures")
    )
    if not _has_both_classes(training_df, "label"):
        return False
    LogisticRegression(regParam=0.001, tol=1e-3).fit(
        _with_feature_vector(training_df)
    ).save(model_path)
    return True


def score(examples_df: DataFrame, model_path: str | None) -> DataFrame:
    """Add ``bot_score``: the saved model's predicted probability, or ``NEUTRAL_PROBABILITY`` if there is no model."""
    if model_path is None:
        return examples_df.withColumn("bot_score", lit(NEUTRAL_PROBABILITY))
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(examples_df)
    )
    return scored_df.select(
        *examples_df.columns, vector_to_array(col("probability"))[1].alias("bot_score")
    )


def compute_holdout_auc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC on the holdout labels, or None if either class is missing."""
    holdout_df = scored_df.filter(col("withheld").isNotNull())
    if not _has_both_classes(holdout_df, "withheld"):
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="bot_score", labelCol="withheld"
    ).evaluate(holdout_df)


def _event_features() -> dict[str, Column]:
    comment = col("comment")
    return {
        "is_minor": col("minor"),
        "is_edit": col("event_type") == "edit",
        "is_creation": col("event_type") == "new",
        "is_article": col("namespace_id") == 0,
        "comment_size": log1p(length(comment)),
        "comment_has_number": comment.rlike("[0-9]"),
        "comment_has_heading": comment.contains(":"),
    }


def _aggregate_account_features(
    event_features_df: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Compute per-account volume, events per active minute, username flags, feature means and label counts per fold."""
    label_counts = {
        f"{class_name}_{fold}": count_if(
            (col("fold") == fold) & (col("label") == label)
        )
        for fold in _FOLDS
        for class_name, label in (("bots", 1), ("humans", 0))
    }
    event_count = F.sum("events")
    return (
        event_features_df.groupBy("user", "minute")
        .agg(
            F.count("*").alias("events"),
            *sum_columns(*feature_names),
            *(count.alias(name) for name, count in label_counts.items()),
        )
        .groupBy("user")
        .agg(
            *sum_columns(*label_counts),
            log(event_count).alias("volume"),
            log(avg("events")).alias("pace"),
            col("user").rlike(_BOT_NAME_PATTERN).cast("double").alias("has_bot_name"),
            col("user").rlike(_IP_ADDRESS_PATTERN).cast("double").alias("is_address"),
            *(
                (F.sum(name) / event_count).alias(f"usual_{name}")
                for name in feature_names
            ),
        )
    )


def _out_of_fold_log_odds() -> Column:
    """Target-encode the account as the out-of-fold log odds of its training labels.

    Training events in even hours use labels from odd hours and vice versa, so an event's own label never leaks into its
    features. Holdout events use both folds.
    """

    def out_of_fold_count(class_name: str) -> Column:
        return sum(
            when(col("fold") == fold, 0).otherwise(col(f"{class_name}_{fold}"))
            for fold in _FOLDS
        )

    return log((out_of_fold_count("bots") + 0.5) / (out_of_fold_count("humans") + 0.5))


def _with_feature_vector(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumn("features", array_to_vector(col("measures")))


def _has_both_classes(df: DataFrame, label_column: str) -> bool:
    return bool(df.agg(F.min(label_column) < F.max(label_column)).first()[0])
