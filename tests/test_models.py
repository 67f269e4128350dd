"""Test the models against simple baselines on held-out logs, and on synthetic logs with known ground truth."""

import os
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from logweir.functions.clock import DAY, SECOND
from logweir.models import forecast, requests
from logweir.models.hosts import cluster_hosts
from logweir.models.incident_hours import score_incident_hours
from logweir.models.root_cause import rank_root_causes, propagate_blame
from logweir.models.surprise import score_surprise
from logweir.models.templates import assign_templates
from logweir.operators.cleaning import clean_logs
from logweir.plans import inputs, learning
from logweir.session import create_local_df
from logweir.sources.parquet import MissingOutputError
from logweir.sources.tables import TABLE_SCHEMAS, read_table
from tests.support.logs import (
    DAY_SECONDS,
    HOUR_SECONDS,
    START_TIME,
    timestamp_at,
    make_clean_df,
    log,
    make_raw_df,
)
from tests.support.results import (
    assert_same_rows,
    column,
    records,
    collect_sorted_tuples,
)

FEATURE_COLUMNS = ["error_share", "warn_share", "mean_log_rt"]


@pytest.fixture(params=["sf0.001", "sf0.01"])
def training_tables(request) -> str:
    """Return the path of a warehouse with either a few dozen or several hundred logs per service."""
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def join_predictions(spark, tables, predictions_df) -> pd.DataFrame:
    """Join the new logs to a model's predictions, asserting exactly one prediction per log."""
    new_logs = to_pandas(inputs.load_new_logs(spark, tables))
    predictions = to_pandas(predictions_df)
    assert sorted(predictions["log_id"]) == sorted(new_logs["log_id"])
    return new_logs.merge(predictions, on="log_id", suffixes=("", "_returned"))


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_error_risk_is_comparable_to_status_code_baseline(spark, training_tables):
    train = (
        to_pandas(inputs.load_raw_logs(spark, training_tables))
        .dropna(subset="level")
        .fillna({"statusCode": -99})
    )
    error_rates = (train["level"] == "ERROR").groupby(train["statusCode"]).mean()
    holdout = join_predictions(
        spark, training_tables, learning.error_risk_model(spark, training_tables)
    )
    assert holdout["error_chance"].between(0, 1).all()
    assert holdout["is_error"].isna().equals(holdout["level"].isna())
    holdout = holdout.dropna(subset="level")
    y_true = holdout["level"] == "ERROR"
    baseline = (
        holdout["statusCode"]
        .fillna(-99)
        .map(error_rates)
        .fillna((train["level"] == "ERROR").mean())
    )
    assert ((holdout["error_chance"] - y_true) ** 2).mean() <= 1.05 * (
        (baseline - y_true) ** 2
    ).mean()


def test_expected_latency_outperforms_per_service_geometric_mean(spark, sample_tables):
    train = to_pandas(
        inputs.load_raw_logs(spark, sample_tables).where("responseTime > 0")
    ).fillna({"service": "(none)"})
    service_means = np.log(train["responseTime"]).groupby(train["service"]).mean()
    holdout = join_predictions(
        spark, sample_tables, learning.expected_latency_model(spark, sample_tables)
    )
    assert np.isfinite(np.log(holdout["expected_rt"])).all()
    holdout = holdout[holdout["responseTime"] > 0]
    y_true = np.log(holdout["responseTime"])
    baseline = (
        holdout["service"]
        .fillna("(none)")
        .map(service_means)
        .fillna(np.log(train["responseTime"]).mean())
    )
    assert ((y_true - np.log(holdout["expected_rt"])) ** 2).mean() < (
        (y_true - baseline) ** 2
    ).mean()


def test_saved_model_captures_host_effect_and_falls_back_for_unseen_values(
    spark, tmp_path
):
    train_logs = [
        log(host="fast", responseTime=10.0),
        log(host="slow", responseTime=1000.0),
    ] * 400
    requests.train_expected_latency(make_raw_df(spark, train_logs), str(tmp_path))
    unseen_log = log(service=None, env=None, level=None, statusCode=None, host=None)
    test_df = make_raw_df(
        spark, [log(host="fast"), log(host="slow"), log(host="new"), unseen_log]
    )
    predictions = column(
        requests.predict_expected_latency(test_df, str(tmp_path)), "expected_rt"
    )
    assert predictions == pytest.approx([10, 1000, 100, 100], rel=0.15)


def test_error_risk_ignores_host_differences_within_sampling_noise(spark, tmp_path):
    error_counts = {"a": 4, "b": 5, "c": 6}
    train_logs = [
        log(host=host, level="ERROR" if n < error_counts[host] else "INFO")
        for host in error_counts
        for n in range(20)
    ]
    requests.train_error_risk(make_raw_df(spark, train_logs), str(tmp_path))
    probabilities = column(
        requests.predict_error_risk(make_raw_df(spark, train_logs), str(tmp_path)),
        "error_chance",
    )
    assert min(probabilities) == max(probabilities) == pytest.approx(0.25, abs=0.01)


def test_model_trained_without_errors_predicts_nonzero_probability(spark, tmp_path):
    logs_df = make_raw_df(spark, [log()] * 50)
    with pytest.raises(MissingOutputError):
        requests.predict_error_risk(logs_df, str(tmp_path / "model"))
    requests.train_error_risk(logs_df, str(tmp_path / "model"))
    assert (
        0
        < requests.predict_error_risk(logs_df, str(tmp_path / "model"))
        .first()
        .error_chance
        < 0.01
    )


def test_forecast_is_comparable_to_previous_week_mean(spark, sample_tables):
    result = to_pandas(learning.traffic_forecast(spark, sample_tables)).set_index(
        ["service", "hour_start"]
    )
    history = to_pandas(inputs.load_clean_logs(spark, sample_tables))
    forecast_day = history["received_at"].max().floor("D") + timedelta(1)
    last_week = history[
        history["timestamp"].between(
            forecast_day - timedelta(7), forecast_day, inclusive="left"
        )
    ]
    baseline = (
        last_week.groupby(
            ["service", forecast_day + pd.to_timedelta(last_week["hour"], "h")]
        ).size()
        / 7
    )
    holdout = to_pandas(clean_logs(inputs.load_new_logs(spark, sample_tables)))
    actual = (
        holdout.groupby(["service", holdout["timestamp"].dt.floor("h")])
        .size()
        .reindex(result.index, fill_value=0)
    )

    assert len(result) == 24 * history["service"].nunique()
    assert (result["actual_logs"] == actual).all() and actual.sum() > 0
    assert (result["forecast_logs"] >= 0).all()
    baseline_error = (baseline.reindex(result.index, fill_value=0) - actual).abs().sum()
    assert (result["forecast_logs"] - actual).abs().sum() <= 1.05 * baseline_error


def test_forecast_captures_daily_seasonality_and_ignores_single_spike(spark):
    nightly_logs = [
        log(day * DAY_SECONDS + 3 * HOUR_SECONDS) for day in range(7) for _ in range(20)
    ]
    logs_df = make_raw_df(
        spark, nightly_logs + [log(DAY_SECONDS + 15 * HOUR_SECONDS)] * 200
    )
    first_day = int(START_TIME.timestamp()) * SECOND // DAY
    history = forecast.History.of(logs_df)
    assert history == forecast.History(first_day, first_day + 6)
    expected = [20.0 if hour == 3 else 0.0 for hour in range(24)]
    assert (
        column(
            forecast.forecast_traffic(clean_logs(logs_df), history),
            "forecast_logs",
            "hour_start",
        )
        == expected
    )


def test_forecast_uses_history_older_than_four_weeks(spark):
    def forecast_midnight_traffic(older_daily_count: int) -> float:
        counts = [older_daily_count] * 21 + [8, 12] * 14
        logs_df = make_raw_df(
            spark,
            [
                log(day * DAY_SECONDS)
                for day, count in enumerate(counts)
                for _ in range(count)
            ],
        )
        forecast_df = forecast.forecast_traffic(
            clean_logs(logs_df), forecast.History.of(logs_df)
        )
        return column(forecast_df, "forecast_logs", "hour_start")[0]

    assert [forecast_midnight_traffic(count) for count in (8, 12)] == [8, 12]


def test_host_clusters_converge_with_inertia_no_worse_than_quartiles(
    spark, sample_tables
):
    hosts = (
        to_pandas(learning.host_clusters(spark, sample_tables))
        .set_index("host")
        .sort_index()
    )
    logs = to_pandas(
        inputs.load_raw_logs(spark, sample_tables).where("responseTime > 0")
    )
    features = [
        logs["level"] == "ERROR",
        logs["level"] == "WARN",
        np.log(logs["responseTime"]),
    ]
    assert np.allclose(
        hosts[FEATURE_COLUMNS], pd.concat(features, axis=1).groupby(logs["host"]).mean()
    )
    points = (hosts[FEATURE_COLUMNS] - hosts[FEATURE_COLUMNS].mean()) / hosts[
        FEATURE_COLUMNS
    ].std()

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(hosts["cluster"]).mean()
    nearest_centroid = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_centroid == hosts["cluster"]).mean() >= 0.98
    for feature in FEATURE_COLUMNS:
        assert compute_inertia(hosts["cluster"]) <= compute_inertia(
            pd.qcut(points[feature].rank(method="first"), 4, labels=False)
        )


def test_identical_hosts_share_cluster_in_small_dataset(spark):
    logs = [log(host="a"), log(host="b"), log(host="c", level="ERROR"), log(host=None)]
    a, b, c = column(cluster_hosts(make_raw_df(spark, logs)), "cluster", "host")
    assert a == b != c


def test_incident_hour_auc_is_at_least_error_rate_baseline(spark, sample_tables):
    scored = (
        to_pandas(learning.incident_hour_model(spark, sample_tables))
        .set_index(["service", "hour_start"])
        .sort_index()
    )
    logs = to_pandas(inputs.load_clean_logs(spark, sample_tables))
    logs = logs[logs["timestamp"] >= learning.TRAINED_UNTIL]
    error_rates = (
        (logs["level"] == "ERROR")
        .groupby([logs["service"], logs["timestamp"].dt.floor("h")])
        .mean()
    )
    assert list(scored.index) == list(error_rates.index)
    assert scored["score"].between(0, 1).all()
    baseline = pd.Series(error_rates.to_numpy(), scored.index)
    assert compute_roc_auc(scored["score"], scored["in_incident"]) >= compute_roc_auc(
        baseline, scored["in_incident"]
    )


def test_incidents_after_cutoff_set_labels_without_leaking_into_scores(
    spark, awkward_tables
):
    clean_df = inputs.load_clean_logs(spark, awkward_tables)
    incidents_df = read_table(spark, awkward_tables, "incidents")
    cutoff = timestamp_at(4 * DAY_SECONDS)
    with_future_df = score_incident_hours(clean_df, incidents_df, cutoff)
    without_future_df = score_incident_hours(
        clean_df, incidents_df.where(incidents_df.started_at < cutoff), cutoff
    )
    assert_same_rows(
        with_future_df.drop("in_incident"), without_future_df.drop("in_incident")
    )
    labelled_hours = collect_sorted_tuples(
        with_future_df.where("in_incident AND service IN ('cart', 'mail')"),
        "service",
        "hour_start",
    )
    expected_hours = [("cart", 106), ("cart", 107), ("cart", 119), ("mail", 106)]
    assert [row for row in labelled_hours if row[1].year == 2024] == [
        (name, timestamp_at(h * HOUR_SECONDS)) for name, h in expected_hours
    ]


def test_templates_mask_variable_tokens_and_collapse_repeated_frames(spark):
    tenants = ["amber", "birch", "倉庫", "delta", "flint"]
    messages = [
        f"listed {n} orders for tenant {name}" for n, name in enumerate(tenants)
    ]
    messages += [
        "cache warm",
        "pool full",
        "failed\n in step 1\n in step 2",
        "failed\n in step 3",
        "",
        None,
    ]
    assignments = records(
        assign_templates(make_raw_df(spark, [log(message=text) for text in messages])),
        "log_id",
    )
    assert [row["template"] for row in assignments] == [
        *["listed <*> orders for tenant <*>"] * 5,
        "cache warm",
        "pool full",
        *["failed\n in step <*>"] * 2,
        "",
        None,
    ]
    assert len({row["template_id"] for row in assignments}) == 6


def test_templates_mask_token_only_in_contexts_where_it_varies(spark):
    static_messages = [
        "login failed",
        "login accepted",
        "started",
        "stopped",
        "crashed",
        "healthy",
    ]
    payment_messages = [
        f"payment {outcome}"
        for outcome in ("failed", "accepted", "pending", "refunded", "void", "late")
    ]
    messages = [
        *static_messages,
        *payment_messages,
        "tried: pending, refunded, pending",
        "void late void",
    ]
    assert column(
        assign_templates(make_raw_df(spark, [log(message=text) for text in messages])),
        "template",
    ) == [
        *static_messages,
        *["payment <*>"] * 6,
        "tried: <*>",
        "void <*>",
    ]


def test_all_messages_map_to_small_set_of_templates(spark, tables):
    logs = to_pandas(inputs.load_raw_logs(spark, tables))
    assignments = to_pandas(learning.mined_log_templates(spark, tables))
    assert sorted(assignments["log_id"]) == sorted(logs["log_id"])
    assert assignments["template"].isna().equals(assignments["message"].isna())
    assert 5 < assignments["template"].nunique() < logs["message"].nunique() / 10


def test_injected_anomalies_score_highest_with_correct_reasons(spark):
    normal_logs = [log(second, host=f"h{second % 2}") for second in range(300)]
    anomalies = {
        "response_time": log(responseTime=9000.0),
        "status": log(statusCode=None),
        "level": log(level="FATAL"),
        "host": log(host="stranger"),
        "hour": log(5 * HOUR_SECONDS),
    }
    slow_service_logs = [log(service="batch", responseTime=9000.0)] * 50
    scored = records(
        score_surprise(
            make_raw_df(spark, [*anomalies.values(), *normal_logs, *slow_service_logs])
        ),
        "log_id",
    )
    assert [row["main_reason"] for row in scored[:5]] == list(anomalies)
    assert min(row["score"] for row in scored[:5]) > 5 + max(
        row["score"] for row in scored[5:]
    )


def test_anomaly_scores_cover_all_logs_and_have_zero_mean(spark, tables):
    scored = to_pandas(learning.unsupervised_anomaly_scores(spark, tables))
    assert sorted(scored["log_id"]) == column(
        inputs.load_raw_logs(spark, tables), "log_id"
    )
    assert np.isfinite(scored["score"]).all()
    assert scored["score"].mean() == pytest.approx(0, abs=1e-9)


def test_root_cause_is_first_failing_service_regardless_of_ticket_order(spark):
    logs, tickets = [], []
    for day in range(3):
        for position, service in enumerate(["store", "api", "web"]):
            onset = day * DAY_SECONDS + HOUR_SECONDS + 240 * position
            for seconds in range(onset - 3000, onset + 6000, 60):
                logs.append(
                    log(
                        seconds,
                        service=service,
                        level="ERROR" if 0 <= seconds - onset < 900 else "INFO",
                    )
                )
            tickets.append(
                (
                    len(tickets),
                    service,
                    timestamp_at(onset + 600 - 500 * position),
                    timestamp_at(onset + 900),
                )
            )
    tickets.append((len(tickets), "web", timestamp_at(HOUR_SECONDS + 4000), None))
    ranking_df = rank_root_causes(
        make_clean_df(spark, logs),
        create_local_df(spark, tickets, TABLE_SCHEMAS["incidents"]),
    )
    assert collect_sorted_tuples(
        ranking_df,
        "position",
        "service",
        "blame_share",
        "faults",
        "failed_first",
        "mean_delay_seconds",
    ) == [
        (1, "store", 1.0, 3, 3, 0.0),
        (2, "api", 0.0, 3, 0, 240.0),
        (3, "web", 0.0, 3, 0, 480.0),
    ]


def test_blame_in_cycle_converges_to_analytical_solution(spark):
    """Service a retains 1/4 of its blame and b retains 3/4. Their inflows solve A = 4 + B / 4 and B = 4 + 3 A / 4."""
    edges = [("a", None), ("b", "a")] + [("b", None), ("a", "b")] * 3
    blame_df = propagate_blame(
        create_local_df(spark, edges, "service string, blamed string")
    )
    assert column(blame_df, "blame", "service") == pytest.approx(
        [20 / 13, 84 / 13], rel=1e-13
    )


def test_blame_propagates_along_long_chain_without_single_task_fallback(spark):
    edges = [("s00", None)] + [(f"s{i + 1:02}", f"s{i:02}") for i in range(39)]
    blame_df = propagate_blame(
        create_local_df(spark, edges, "service string, blamed string")
    )
    assert column(blame_df, "blame", "service") == [40.0] + [0.0] * 39
    assert "InPandas" not in blame_df._jdf.queryExecution().executedPlan().toString()


def test_blame_shares_are_ranked_descending_and_sum_to_one(spark, tables):
    shares = column(
        learning.root_cause_ranking(spark, tables), "blame_share", "position"
    )
    assert shares == pytest.approx(sorted(shares, reverse=True))
    assert sum(shares) == pytest.approx(1)
