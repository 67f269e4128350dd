"""Equivalent DuckDB SQL for the queries in :mod:`logweir.plans.exports`."""

from logweir.plans.inputs_sql import (
    LOG_FIELDS,
    METRIC_COLUMNS,
    build_scored_sql,
    with_input_ctes,
)

_SCORED_RAW = build_scored_sql("raw_logs", "timestamp NULLS FIRST, log_id")

EXPORT_RESULTS_JOB = f"""
    SELECT nullif(service, '') AS service, nullif(env, '') AS env, count(*) AS metric_rows,
        sum(totalLogs)::BIGINT AS totalLogs, sum(errorCount)::BIGINT AS errorCount,
        sum(anomalies)::BIGINT AS anomaly_rows
    FROM (
        SELECT service, env, {METRIC_COLUMNS}, sum(is_anomaly) AS anomalies
        FROM {_SCORED_RAW} GROUP BY service, env)
    GROUP BY 1, 2"""

DASHBOARD_PICK_LISTS = """
    SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY choice))::INT AS position, choice
    FROM (SELECT 'service' AS list_name, service AS choice FROM raw_logs UNION SELECT 'env', env FROM raw_logs)
    WHERE choice <> ''"""

DASHBOARD_SLICE_KPIS = f"""
    SELECT pick_id, service, env, coalesce(totalLogs, 0) AS totalLogs, avgResponseTime, errorRate
    FROM dashboard_picks LEFT JOIN (
        SELECT service, env, {METRIC_COLUMNS}
        FROM raw_logs WHERE service <> '' AND env <> '' GROUP BY service, env) USING (service, env)"""

DASHBOARD_ANOMALY_TREND = f"""
    SELECT pick_id, log_id, timestamp, responseTime
    FROM dashboard_picks JOIN {_SCORED_RAW} USING (service, env)
    WHERE is_anomaly = 1 AND service <> '' AND env <> ''"""

PARTITIONED_CLEAN_STORE = with_input_ctes(
    f"""
    SELECT * REPLACE (nullif(service, '') AS service) FROM (SELECT log_id, {LOG_FIELDS}, date, hour FROM clean)"""
)

JSON_LINES_ARCHIVE = f"SELECT log_id, {LOG_FIELDS} FROM raw_logs"
