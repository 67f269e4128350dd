"""DuckDB SQL equivalents of the plans in :mod:`logweir.plans.streams`."""

from logweir.plans.inputs_sql import (
    LOG_COUNTS,
    LOG_FIELDS,
    build_scored_sql,
    with_input_ctes,
)
from logweir.plans.metrics_sql import CLEAN_SERVICE_METRICS

STREAM_INGEST_CLEAN = with_input_ctes(
    f"SELECT line_id, {LOG_FIELDS}, date, hour FROM clean_records"
)

STREAM_DEDUPLICATE = with_input_ctes(f"""
    SELECT * FROM collected
    QUALIFY coalesce(
        received_at > lag(received_at) OVER (PARTITION BY {LOG_FIELDS} ORDER BY received_at, log_id)
            + INTERVAL 1 HOUR,
        true)""")

STREAM_SERVICE_METRICS = CLEAN_SERVICE_METRICS

STREAM_ERROR_RATE_ALERTS = with_input_ctes(f"""
    SELECT service, env, period_start, period_start + INTERVAL 10 MINUTE AS period_end, {LOG_COUNTS},
        100 * errors / logs AS error_pct
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5])) AS period_start FROM clean)
    GROUP BY service, env, period_start HAVING errors >= 3 AND 4 * errors >= logs""")

STREAM_STATUS_COUNTS = with_input_ctes("""
    SELECT hour_start, service, statusLabel, count(*) FILTER (NOT late) AS on_time_logs,
        count(*) FILTER (late) AS late_logs
    FROM (SELECT *, received_at > timestamp + INTERVAL 10 MINUTE AS late FROM clean)
        LEFT JOIN status_lookup USING (statusCode)
    GROUP BY hour_start, service, statusLabel""")

STREAM_ROLLING_ANOMALIES = with_input_ctes(
    f"""
    SELECT log_id, service, env, timestamp, responseTime, z_score, delta, is_anomaly, is_spike
    FROM {build_scored_sql("clean", "received_at, log_id")} WHERE is_anomaly = 1 OR is_spike = 1"""
)

STREAM_ERROR_BURSTS = with_input_ctes("""
    WITH marked AS (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY service, host ORDER BY timestamp)
            + INTERVAL 5 MINUTE AS opens
        FROM clean WHERE failed AND host IS NOT NULL)
    SELECT service, host, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS errors
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY service, host ORDER BY timestamp) AS burst
        FROM marked)
    GROUP BY service, host, burst HAVING count(*) >= 2""")
