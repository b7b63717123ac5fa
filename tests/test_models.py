"""Tests that evaluate the ML models on holdout periods and on patterns injected into synthetic logs."""

from __future__ import annotations

import json
import logging
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from changefeed.plans.models import queries
from tests.building import at, log_rows, message, write_data_folder
from tests.comparing import collect_sorted_rows, run_reference_sql

HOUR = timedelta(hours=1)


def get_last_arrival_time(data_dir):
    return collect_sorted_rows(run_reference_sql("log_records", data_dir), "logged_at")[
        -1
    ][0]


def get_logged_quality_metrics(caplog):
    (record,) = (record for record in caplog.records if record.name == queries.__name__)
    metrics, output_dir = record.args
    with open(f"{output_dir}/quality.json") as metrics_file:
        assert json.load(metrics_file) == metrics
    return metrics


def test_bot_classifier_detects_bots_in_holdout_period(spark, sample_data, caplog):
    caplog.set_level(logging.INFO, queries.__name__)
    cutoff = get_last_arrival_time(sample_data) - 12 * HOUR
    events = collect_sorted_rows(
        run_reference_sql("valid_events", sample_data), "message_id", "bot", "logged_at"
    )
    labels = {
        message_id: bot for message_id, bot, logged_at in events if logged_at > cutoff
    }
    scores = collect_sorted_rows(queries.bot_classifier(spark, sample_data))

    assert [message_id for message_id, _ in scores] == sorted(labels)
    assert all(0 <= score <= 1 for _, score in scores)
    bot_scores, human_scores = (
        np.array([score for key, score in scores if labels[key] is label])
        for label in (True, False)
    )
    auc = (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2
    assert auc > 0.9
    assert get_logged_quality_metrics(caplog)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def write_bot_log(data_dir, train_labels, holdout_labels):
    def make_payloads(labels):
        users = ["Sweeper", "Ann", "New", None]
        return [
            message(user=user, bot=label, comment=None)
            for user, label in zip(users, labels)
        ] * 5

    data_dir.mkdir()
    train_rows = log_rows(make_payloads(train_labels), 1, at("01:00")) + log_rows(
        make_payloads(train_labels), 100, at("02:00")
    )
    return write_data_folder(
        data_dir,
        message_log=train_rows
        + log_rows(make_payloads(holdout_labels), 200, at("23:00")),
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    baseline_df = queries.bot_classifier(
        spark,
        write_bot_log(tmp_path / "plain", [True, False], [True, False, False, None]),
    )
    flipped_df = queries.bot_classifier(
        spark,
        write_bot_log(tmp_path / "flipped", [True, False], [False, True, None, True]),
    )
    scores = dict(collect_sorted_rows(baseline_df))
    assert scores == pytest.approx(dict(collect_sorted_rows(flipped_df)))
    assert scores[200] > scores[202] > scores[201]


def test_bot_classifier_scores_events_with_single_class_training_data(spark, tmp_path):
    scores_df = queries.bot_classifier(
        spark, write_bot_log(tmp_path / "log", [False, False], [True, False])
    )
    assert collect_sorted_rows(scores_df, "bot_score") == [(0.5,)] * 10


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_forecast_outperforms_previous_day_mean_baseline(
    spark, data_root, caplog, size
):
    caplog.set_level(logging.INFO, queries.__name__)
    data_dir = str(data_root / size)
    cutoff = (
        get_last_arrival_time(data_dir).replace(minute=0, second=0, microsecond=0)
        - 11 * HOUR
    )
    events = collect_sorted_rows(
        run_reference_sql("valid_events", data_dir), "wiki", "event_ts", "logged_at"
    )
    actual_counts = Counter(
        (wiki, event_ts.replace(minute=0, second=0, microsecond=0))
        for wiki, event_ts, _ in events
    )
    train_events = [
        (wiki, event_ts) for wiki, event_ts, logged_at in events if logged_at < cutoff
    ]
    last_day_counts = Counter(
        wiki
        for wiki, event_ts in train_events
        if cutoff - 24 * HOUR <= event_ts < cutoff
    )
    forecast = collect_sorted_rows(queries.wiki_activity_forecast(spark, data_dir))

    hours = [cutoff + step * HOUR for step in range(12)]
    assert [row[:2] for row in forecast] == [
        (wiki, hour) for wiki in sorted(dict(train_events)) for hour in hours
    ]
    assert all(count >= 0 for _, _, count in forecast)
    error = sum(
        abs(count - actual_counts[wiki, hour]) for wiki, hour, count in forecast
    )
    baseline_error = sum(
        abs(last_day_counts[wiki] / 24 - actual_counts[wiki, hour])
        for wiki, hour, _ in forecast
    )
    assert error < 0.9 * baseline_error
    assert get_logged_quality_metrics(caplog) == pytest.approx(
        {"forecast_error": error, "baseline_error": baseline_error}
    )


def test_forecast_ignores_events_logged_after_cutoff(spark, tmp_path):
    timestamps = [at(f"{hour:02}:30") for hour in range(12)]
    train_rows = [
        row
        for ts in timestamps
        for row in log_rows([message(ts)] * 4, ts.hour * 10, ts)
    ]
    late_rows = log_rows(
        [message("05:30")] * 50 + [message("05:30", "unseen.example")],
        1000,
        at("23:59"),
    )
    forecast = collect_sorted_rows(
        queries.wiki_activity_forecast(
            spark, write_data_folder(tmp_path, message_log=train_rows + late_rows)
        )
    )
    assert [count for _, _, count in forecast] == pytest.approx([4.0] * 12)


def test_each_wiki_is_assigned_to_nearest_centroid(spark, any_data):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for wiki, event_ts in collect_sorted_rows(
        run_reference_sql("valid_events", any_data), "wiki", "event_ts"
    ):
        hourly_counts[wiki][event_ts.hour] += 1
    profiles = {
        wiki: counts / counts.sum()
        for wiki, counts in hourly_counts.items()
        if counts.sum() >= 20
    }
    actual = collect_sorted_rows(queries.wiki_rhythm_clusters(spark, any_data))

    assert [row[:2] for row in actual] == [
        (wiki, hourly_counts[wiki].sum()) for wiki in profiles
    ]
    assert {row[2] for row in actual} == set(range(5))
    cluster_profiles = [
        [profiles[row[0]] for row in actual if row[2] == cluster]
        for cluster in range(5)
    ]
    centroids = np.array([np.mean(cluster, axis=0) for cluster in cluster_profiles])
    for wiki, _, cluster, distance in actual:
        distances = np.linalg.norm(centroids - profiles[wiki], axis=1)
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        assert distance == pytest.approx(distances.min(), abs=1e-9)


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    below_threshold = [message()] * 19
    payloads = (
        [message("01:00", "a")] * 20
        + [message("01:30", "b")] * 40
        + [message("09:00", "c")] * 20
        + below_threshold
    )
    clusters_df = queries.wiki_rhythm_clusters(
        spark, write_data_folder(tmp_path, message_log=log_rows(payloads))
    )
    assert collect_sorted_rows(clusters_df) == [
        ("a", 20, 1, 0.0),
        ("b", 40, 1, 0.0),
        ("c", 20, 0, 0.0),
    ]


def test_injected_anomalies_score_highest_on_expected_component(spark, tmp_path):
    injected = {
        at("03:00"): (80, {}, "volume_score"),
        at("09:00"): (0, {}, "volume_score"),
        at("15:00"): (10, {"bot": True}, "bot_share_score"),
        at("21:00"): (10, {"event_type": "log"}, "event_mix_score"),
    }
    rows = []
    for window_index in range(288):
        window_start = at("00:00") + window_index * timedelta(minutes=5)
        count, fields, _ = injected.get(window_start, (9 + window_index % 3, {}, None))
        payloads = [
            message(window_start, **{"bot": i == 0, **fields}) for i in range(count)
        ]
        rows += log_rows(payloads, window_index * 100, window_start)
    data_dir = write_data_folder(tmp_path, message_log=rows)
    scored_windows = (
        queries.learned_window_anomalies(spark, data_dir).toArrow().to_pylist()
    )

    assert len(scored_windows) == 288
    detected = {
        row["window_start"].replace(tzinfo=None): row
        for row in scored_windows
        if row["anomaly_score"] > 5
    }
    assert detected.keys() == injected.keys()
    for window_start, (_, _, score_column) in injected.items():
        assert (
            detected[window_start][score_column]
            == detected[window_start]["anomaly_score"]
        )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.bot_classifier, "bot_score"),
        (queries.wiki_activity_forecast, "forecast_count"),
        (queries.learned_window_anomalies, "anomaly_score"),
    ],
)
def test_model_outputs_are_finite_and_non_negative_on_edge_case_data(
    spark, awkward_data, query, column
):
    values = np.array(
        collect_sorted_rows(query(spark, awkward_data), column), dtype=float
    )
    assert values.size
    assert np.isfinite(values).all()
    assert values.min() >= 0
