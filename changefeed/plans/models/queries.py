"""Named queries that train models on a data directory's message log.

The bot classifier and activity forecast hold out the log's last twelve hours. They log their holdout metrics and save
them as ``quality.json`` in their scratch directory.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from changefeed.functions.times import HOUR
from changefeed.plans.messages.stored import get_log_time_range, read_valid_events
from changefeed.plans.models import anomalies, bots, forecast, rhythms
from changefeed.sources.scratch import materialize, scratch_path
from changefeed.sources.storage import write_json_file

logger = logging.getLogger(__name__)

HOLDOUT_HOURS = 12


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a bot classifier, then score the last twelve hours of events without using their labels."""
    output_dir = scratch_path(spark, "bot-classifier")
    cutoff = get_log_time_range(spark, data_dir)[1] - HOLDOUT_HOURS * HOUR
    examples_df = bots.build_examples(
        read_valid_events(spark, data_dir, *bots.INPUT_FIELDS), cutoff
    )
    is_trained = bots.train(examples_df, f"{output_dir}/model")
    scored_df = bots.score(
        examples_df.filter("is_later"), f"{output_dir}/model" if is_trained else None
    )
    predictions_df = materialize(
        scored_df.select("message_id", "bot_score", "withheld")
    )
    _report_holdout_metrics(
        spark, output_dir, {"area_under_roc": bots.compute_holdout_auc(predictions_df)}
    )
    return predictions_df.drop("withheld")


def wiki_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each wiki's hourly event counts for the log's last twelve hours from the events logged earlier."""
    start, end = get_log_time_range(spark, data_dir)
    cutoff = end.replace(minute=0, second=0, microsecond=0) - (HOLDOUT_HOURS - 1) * HOUR
    counts_df = materialize(
        forecast.hourly_counts(read_valid_events(spark, data_dir), cutoff)
    )
    forecast_df = forecast.forecast(counts_df, start, cutoff, HOLDOUT_HOURS)
    errors = dataclasses.asdict(forecast.evaluate_forecast(forecast_df, counts_df))
    _report_holdout_metrics(
        spark,
        scratch_path(spark, "forecast"),
        {f"{name}_error": error for name, error in errors.items()},
    )
    return forecast_df.drop("hour")


def wiki_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wikis into five clusters by daily activity profile."""
    return rhythms.cluster_profiles(
        rhythms.build_daily_profiles(read_valid_events(spark, data_dir))
    )


def learned_window_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each wiki's 5-minute windows for anomalies in volume, bot share and event type distribution."""
    time_range = get_log_time_range(spark, data_dir)
    windows_df = materialize(
        anomalies.compute_window_breakdown(
            read_valid_events(spark, data_dir, "event_type", "bot")
        )
    )
    return anomalies.score(
        windows_df,
        materialize(anomalies.fit_baselines(windows_df, *time_range)),
        *time_range,
    )


def _report_holdout_metrics(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, float | None]
) -> None:
    write_json_file(spark, f"{output_dir}/quality.json", metrics)
    logger.info("Quality on the withheld hours: %s (saved in %s)", metrics, output_dir)
