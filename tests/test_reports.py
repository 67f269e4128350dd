"""Test report edge cases on small sets of logs with hand-computed results."""

import math

import pytest

from logweir.plans import (
    anomalies,
    health,
    incidents,
    latency,
    messages,
    metrics,
    quality,
)
from tests.support.logs import HOUR_SECONDS, timestamp_at, log, assign_log_ids
from tests.support.results import collect_sorted_tuples
from tests.support.warehouse import write_warehouse

# Z-scores of a single outlier following twenty and ten identical values, respectively.
AFTER_TWENTY = 20 / math.sqrt(21)
AFTER_TEN = 10 / math.sqrt(11)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on a warehouse of the given logs and collects the named columns, sorted."""

    def run(query, columns: str, logs, tickets=(), incoming=()) -> list[tuple]:
        ticket_fields = ("incident_id", "service", "started_at", "ended_at")
        rows_by_table = {
            "raw_logs": assign_log_ids(logs),
            "incoming_logs": assign_log_ids(incoming),
            "incidents": [
                dict(zip(ticket_fields, (n, *ticket), strict=True))
                for n, ticket in enumerate(tickets, 1)
            ],
            "status_lookup": [
                {"statusCode": code, "statusLabel": "ok"} for code in (200, 204)
            ],
        }
        return collect_sorted_tuples(
            query(spark, write_warehouse(tmp_path, rows_by_table)), *columns.split()
        )

    return run


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def error(seconds: float = 0, **fields) -> dict:
    return log(seconds, level="ERROR", **fields)


def make_logs_with_outlier(
    seconds: float, after: int = 20, value: float = 100.0, **fields
) -> list[dict]:
    """Return ``after`` baseline logs, followed one second later by a latency outlier at ``seconds``."""
    return [log(seconds - 1, **fields)] * after + [
        log(seconds, responseTime=value, **fields)
    ]


def test_incident_window_includes_start_and_excludes_end(report):
    logs = [
        error(9),
        error(10, host=None),
        error(19, responseTime=30.0),
        log(15, responseTime=None),
        error(20),
    ]
    tickets = [
        ("shop", timestamp_at(10), timestamp_at(20)),
        ("shop", timestamp_at(20), None),
        ("shop", timestamp_at(20), timestamp_at(10)),
        ("shop", None, timestamp_at(20)),
    ]
    columns = "incident_id logs errors error_hosts mean_rt first_error_at"
    assert report(incidents.incident_impact, columns, logs, tickets) == [
        (1, 3, 2, 1, 20.0, timestamp_at(10)),
        (2, 1, 1, 1, 10.0, timestamp_at(20)),
        (3, 0, 0, 0, None, None),
        (4, 0, 0, 0, None, None),
    ]


def test_alert_in_overlapping_incidents_counts_once_and_detects_both(report):
    tickets = [
        ("shop", timestamp_at(0), None),
        ("shop", timestamp_at(100), timestamp_at(101)),
        ("cart", timestamp_at(0), timestamp_at(100)),
    ]
    logs = make_logs_with_outlier(100) + make_logs_with_outlier(
        100, after=10, service="cart"
    )
    columns = "threshold flagged flagged_in_incident incidents_caught"
    actual = report(incidents.detector_threshold_sweep, columns, logs, tickets)
    assert actual == [
        (2, 2, 1, 2),
        (2.5, 2, 1, 2),
        (3, 2, 1, 2),
        (3.5, 1, 1, 2),
        (4, 1, 1, 2),
    ]


def test_detection_delay_uses_first_anomaly_within_incident(report):
    logs = (
        make_logs_with_outlier(100)
        + make_logs_with_outlier(200)
        + make_logs_with_outlier(300)
    )
    tickets = [
        ("shop", timestamp_at(101), None),
        ("shop", timestamp_at(0), timestamp_at(100)),
    ]
    actual = report(
        incidents.incident_detection_delay,
        "incident_id anomalies delay_seconds",
        logs,
        tickets,
    )
    assert actual == [(1, 2, 99), (2, 0, None)]


def test_error_traits_require_three_errors_and_share_above_baseline(report):
    logs = [error(10, host="bad")] * 3 + [error(10, host="rare")] * 2 + [error(99)] * 5
    columns = "trait value errors share usual_share"
    actual = report(
        incidents.incident_error_traits,
        columns,
        logs,
        [("shop", timestamp_at(0), timestamp_at(50))],
    )
    assert actual == [("host", "bad", 3, 0.6, 0.3)]


def test_search_context_is_limited_to_same_host_and_repeated_per_hit(report):
    texts = ["TIMED out", None, "between", "it timed out"]
    logs = [log(0, message=text) for text in texts] + [
        log(host="other"),
        log(host=None, message="timed out"),
    ]
    assert report(
        messages.search_with_context, "hit_log_id distance message", logs
    ) == [
        (1, 0, "TIMED out"),
        (1, 1, None),
        (1, 2, "between"),
        (4, -2, None),
        (4, -1, "between"),
        (4, 0, "it timed out"),
    ]


def test_six_hour_burn_rate_uses_time_based_window_across_gaps(report):
    logs = [
        error(0),
        log(5 * HOUR_SECONDS),
        log(6 * HOUR_SECONDS),
        error(20 * HOUR_SECONDS),
        error(0, env="dev"),
    ]
    actual = report(
        health.error_budget_burn, "hour_start burn_1h burn_6h budget_used", logs
    )
    assert [row[1:] for row in actual] == approx_rows(
        [(20, 20, 5), (0, 10, 5), (0, 0, 5), (20, 20, 10)]
    )


def test_error_rate_anomaly_requires_ten_prior_hours_with_logs(report):
    baseline_hours = {"shop": 10, "cart": 9}
    logs = [
        log(3 * hour * HOUR_SECONDS, service=name)
        for name, hours in baseline_hours.items()
        for hour in range(hours)
    ]
    logs += [
        make_log(99 * HOUR_SECONDS, service=name)
        for name in baseline_hours
        for make_log in (log, error)
    ]
    actual = report(
        anomalies.error_rate_anomalies, "service error_pct mean_pct z_score", logs
    )
    assert actual == approx_rows([("shop", 50, 50 / 11, AFTER_TEN)])


def test_error_rate_ties_are_broken_by_error_count_then_service_name(report):
    counts = {
        "b": (1, 10),
        "a": (1, 10),
        "Z": (1, 10),
        "more": (2, 20),
        "top": (2, 10),
        "c": (1, 10),
        "few": (9, 9),
    }
    logs = [
        (error if n < errors else log)(service=name)
        for name, (errors, total) in counts.items()
        for n in range(total)
    ]
    actual = report(
        metrics.worst_services_by_day, "position service", logs + [log(env="dev")] * 10
    )
    assert actual == list(enumerate(["top", "more", "Z", "a", "b"], start=1))


def test_robust_outliers_require_nonzero_mad_and_use_interpolated_median(report):
    latencies = {
        "shop": [1, 2, 3, 4, 11, 12, None],
        "flat": [5, 5, 5, 900],
        "wide": [0, 1, 2, 3, 90],
    }
    logs = [
        log(service=name, responseTime=value)
        for name, values in latencies.items()
        for value in values
    ]
    logs += [
        log(service="even", responseTime=value)
        for value in (1.0, 2.0, 3.0, 4.0, 5.0, 12.0)
    ]
    actual = report(
        latency.robust_latency_outliers, "service median_rt mad_rt score", logs
    )
    assert actual == approx_rows(
        [("even", 3.5, 1.5, 0.6745 * 8.5 / 1.5), ("wide", 2, 1, 0.6745 * 88)]
    )


def test_top_ten_anomalies_break_ties_by_log_id_and_preserve_sign(report):
    logs = make_logs_with_outlier(0, after=10, env="dev") + make_logs_with_outlier(
        1000, value=1.0
    )
    logs += [
        row for seconds in range(900, 0, -90) for row in make_logs_with_outlier(seconds)
    ]
    expected = [
        (rank, 11 + 21 * rank, AFTER_TWENTY * (-1 if rank == 1 else 1))
        for rank in range(1, 11)
    ]
    assert report(
        anomalies.top_anomalies, "position log_id z_score", logs
    ) == approx_rows(expected)


def test_error_template_is_new_unless_same_service_logged_it_as_error(report):
    logs = [
        error(message="known 1"),
        log(message="harmless"),
        error(service="cart", message="foreign"),
    ]
    incoming = [
        error(message="known 2\ntrace"),
        error(5, message="harmless", host=None),
    ]
    incoming += [error(7, message="foreign", log_id=9)] * 2
    actual = report(
        messages.new_error_templates,
        "template logs hosts first_received",
        logs,
        incoming=incoming,
    )
    assert actual == [
        ("foreign", 1, 1, timestamp_at(7)),
        ("harmless", 1, 0, timestamp_at(5)),
    ]


def test_template_masks_ascii_tokens_containing_digits_in_first_line(report):
    logs = [
        log(message="GET /v2/a/17 ref 0a9f"),
        error(message="GET /v3/a/1 ref 7\nat x"),
        log(message="\nonly below"),
    ]
    logs += [log(message="é1 bay٣"), log(message=None), log(service=None)]
    assert report(
        messages.message_templates, "template logs errors variants example_log_id", logs
    ) == [
        ("", 1, 0, 1, 3),
        ("GET /#/a/# ref #", 2, 1, 2, 1),
        ("é# bay٣", 1, 0, 1, 4),
    ]


def test_route_keeps_version_masks_ids_and_strips_query_string(report):
    logs = [
        log(message="GET /v2/orders/17?page=2 ok"),
        error(message="GET /v2/orders/x9", responseTime=30.0),
    ]
    logs += [log(message="get /v2/orders"), log(message="then GET /v2/orders")]
    actual = report(
        messages.endpoint_metrics, "method route logs error_pct mean_rt max_rt", logs
    )
    assert actual == [("GET", "/v2/orders/{id}", 2, 50, 20, 30)]


def test_stack_frames_are_counted_once_per_error(report):
    logs = [
        error(message="x\n in load 1\n\tin parse\r\n in load 2"),
        error(message="y\nin parse", host="h2"),
    ]
    actual = report(
        messages.trace_hotspots,
        "frame errors on_top hosts",
        [*logs, log(message="z\nin parse")],
    )
    assert actual == [("in load #", 1, 1, 1), ("in parse", 2, 1, 2)]


def test_log_volume_counts_bytes_and_treats_null_message_as_zero(report):
    logs = [
        log(message="é"),
        log(message=None),
        log(message="📦"),
        log(message="ab", level=None),
    ]
    actual = report(
        quality.log_volume_by_level,
        "level logs message_bytes largest_bytes share",
        logs,
    )
    assert actual == [("INFO", 3, 6, 4, 0.75), (None, 1, 2, 2, 0.25)]


def test_quality_profile_distinguishes_null_empty_and_unexpected_values(report):
    logs = [
        log(statusCode=100, responseTime=0.0, env="staging"),
        log(statusCode=599, responseTime=-0.5, level="error", timestamp="", host=""),
        log(
            statusCode=600,
            responseTime=None,
            level=None,
            timestamp="2024-02-30T00:00:00",
            env="prod ",
        ),
    ]
    columns = "field null_values empty_values distinct_values unexpected_values"
    assert report(quality.field_quality_profile, columns, logs) == [
        ("env", 0, 0, 3, 1),
        ("host", 0, 1, 2, 0),
        ("level", 1, 0, 2, 1),
        ("message", 0, 0, 1, 0),
        ("responseTime", 1, 0, 2, 1),
        ("service", 0, 0, 1, 0),
        ("statusCode", 0, 0, 3, 1),
        ("timestamp", 0, 1, 3, 2),
    ]


def test_env_audit_maps_values_without_exact_allow_list_match_to_unknown(report):
    logs = [
        log(),
        log(service=None),
        log(env="PROD"),
        log(env="staging"),
        log(env=None),
    ]
    assert report(
        quality.env_allow_list_audit, "raw_env clean_env logs services share", logs
    ) == [
        ("PROD", "unknown", 1, 1, 0.2),
        ("prod", "prod", 2, 1, 0.4),
        ("staging", "unknown", 1, 1, 0.2),
        (None, "unknown", 1, 1, 0.2),
    ]


def test_mean_across_services_is_unweighted_and_skips_null_means(report):
    logs = [log()] * 3 + [
        error(service=None, responseTime=50.0),
        log(service="mute", responseTime=None),
    ]
    actual = report(
        metrics.env_latency_summary,
        "services mean_rt error_pct service_mean_rt service_error_pct",
        logs,
    )
    assert actual == approx_rows([(3, 20, 20, 30, 100 / 3)])


def test_staging_ratio_is_null_for_missing_env_or_zero_denominator(report):
    logs = [
        log(),
        error(env="staging", responseTime=25.0),
        log(service="new", env="staging"),
    ]
    logs += [
        log(service="x", env="dev"),
        log(service="zero", responseTime=0.0),
        log(service="zero", env="staging"),
    ]
    actual = report(
        metrics.prod_vs_staging,
        "service prod_logs prod_error_pct staging_error_pct rt_ratio",
        logs,
    )
    assert actual == [
        ("new", 0, None, 0, None),
        ("shop", 1, 0, 100, 2.5),
        ("zero", 1, 0, 0, None),
    ]


def test_rollup_subtotals_are_weighted_by_log_count(report):
    logs = [
        log(),
        log(),
        error(env="qa", responseTime=None),
        log(service="cart", responseTime=0.5),
    ]
    assert report(
        metrics.insights_rollup,
        "grain service env totalLogs avgResponseTime errorRate",
        logs,
    ) == [
        ("all", None, None, 4, 5.13, 25.0),
        ("service", "cart", None, 1, 0.5, 0.0),
        ("service", "shop", None, 3, 6.67, 33.33),
        ("service_env", "cart", "prod", 1, 0.5, 0.0),
        ("service_env", "shop", "prod", 2, 10.0, 0.0),
        ("service_env", "shop", "unknown", 1, 0.0, 100.0),
    ]


def test_throughput_uses_tumbling_hour_and_second_windows(report):
    logs = [
        log(0.9),
        log(1.0),
        log(1.9),
        log(3599.999999, responseTime=None),
        log(3600),
    ]
    actual = report(
        health.hourly_throughput, "hour logs_per_second peak_second_logs mean_rt", logs
    )
    assert actual == approx_rows([(0, 4 / 3600, 2, 7.5), (1, 1 / 3600, 1, 10)])


def test_anomaly_baselines_span_hour_boundaries(report):
    actual = report(
        anomalies.anomalies_over_time,
        "hour logs anomalies spikes",
        make_logs_with_outlier(HOUR_SECONDS),
    )
    assert actual == [(0, 20, 0, 0), (1, 1, 1, 1)]


def test_flags_are_computed_across_status_codes_and_counted_by_label(report):
    logs = [log()] * 20 + [
        log(1, responseTime=100.0, statusCode=None),
        log(2, statusCode=999),
    ]
    logs += [log(3, responseTime=15.0, statusCode=204), log(4, responseTime=23.0)]
    actual = report(
        anomalies.flags_by_status_label,
        "statusLabel logs anomalies spikes both_flags",
        logs,
    )
    assert actual == [("ok", 22, 0, 1, 0), (None, 2, 1, 1, 1)]


def test_status_breakdown_includes_unmatched_and_null_codes(report):
    logs = [log(), error(), log(statusCode=None), log(statusCode=418), log(env="dev")]
    assert report(
        metrics.status_label_breakdown, "env statusCode statusLabel errors share", logs
    ) == [
        ("dev", 200, "ok", 0, 1),
        ("prod", 0, None, 0, 0.25),
        ("prod", 200, "ok", 1, 0.5),
        ("prod", 418, None, 0, 0.25),
    ]


def test_services_sharing_two_failing_hours_form_connected_components(report):
    failing_hours = {
        "a": [0, 1],
        "b": [0, 1, 2, 3],
        "c": [2, 3],
        "once": [0, 9],
        "diluted": [0, 1],
        "half": [0, 2],
    }
    logs = [
        error(hour * HOUR_SECONDS, service=name)
        for name, hours in failing_hours.items()
        for hour in hours * 3
    ]
    logs += [log(service="diluted")] * 4 + [log(service="half")] * 3
    logs += [error(hour * HOUR_SECONDS, service="few") for hour in (0, 0, 1, 1)]
    assert report(
        health.co_failing_service_groups, "service links group_name group_size", logs
    ) == [
        ("a", 1, "a", 4),
        ("b", 3, "a", 4),
        ("c", 1, "a", 4),
        ("diluted", 0, "diluted", 1),
        ("few", 0, "few", 1),
        ("half", 1, "a", 4),
        ("once", 0, "once", 1),
    ]


def test_histogram_bucket_upper_bounds_are_inclusive(report):
    logs = [
        log(responseTime=value, timestamp=None)
        for value in (-1.0, 10.0, 10.01, 5000.0, 5000.01, None)
    ]
    actual = report(
        latency.latency_histogram, "bucket upper_ms logs cumulative_share", logs
    )
    assert actual[:3] == [(1, 10, 2, 0.4), (2, 25, 1, 0.6), (3, 50, 0, 0.6)]
    assert actual[8:] == [(9, 5000, 1, 0.8), (10, None, 1, 1)]
