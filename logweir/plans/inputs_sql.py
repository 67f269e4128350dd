"""DuckDB input CTEs and SQL fragments shared by the other ``_sql`` modules.

Timestamps are timezone-naive UTC, so results do not depend on DuckDB's time zone setting.
"""

import re


def parse_timestamp_sql(column: str) -> str:
    """Build an expression that parses an ISO 8601 string column to a UTC timestamp, or null if invalid."""
    return rf"""
        CASE WHEN regexp_full_match({column},
                '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-](0\d|1[0-7]):[0-5]\d)?')
            AND NOT starts_with({column}, '0000')
        THEN try_cast({column}[:19] AS TIMESTAMP)
            + to_microseconds(rpad(regexp_extract({column}, '\.(\d+)', 1), 6, '0')::BIGINT)
            - to_minutes(CASE WHEN {column}[-6] IN ('+', '-')
                THEN {column}[-6:-4]::INT * 60 + ({column}[-6] || {column}[-2:])::INT ELSE 0 END)
        END"""


def _build_clean_sql(table: str) -> str:
    return f"""
        SELECT * REPLACE (
                coalesce(responseTime, 0) AS responseTime, coalesce(statusCode, 0) AS statusCode,
                CASE WHEN env IN ('prod', 'dev') THEN env ELSE 'unknown' END AS env),
            responseTime AS logged_rt, statusCode AS logged_status, level IS NOT DISTINCT FROM 'ERROR' AS failed,
            strftime(timestamp, '%Y-%m-%d') AS date, hour(timestamp)::INT AS hour,
            date_trunc('hour', timestamp) AS hour_start
        FROM (SELECT * REPLACE ({parse_timestamp_sql('"timestamp"')} AS timestamp) FROM {table})
        WHERE timestamp IS NOT NULL AND service IS NOT NULL"""


def build_scored_sql(table: str, order_by: str) -> str:
    """Build a subquery that adds rolling z-score, anomaly and spike columns, ordering each slice by ``order_by``."""
    return f"""(
        SELECT *, (responseTime - mean_rt) / nullif(std_rt, 0) AS z_score,
            coalesce(abs(z_score) > 3, false)::INT AS is_anomaly,
            (responseTime - prev_rt) / nullif(prev_rt, 0) AS delta, coalesce(delta > 0.5, false)::INT AS is_spike
        FROM (
            SELECT *, avg(responseTime) OVER recent AS mean_rt,
                stddev_samp(responseTime) OVER recent
                    * (min(responseTime) OVER recent < max(responseTime) OVER recent)::INT AS std_rt,
                lag(responseTime) OVER (PARTITION BY service, env ORDER BY {order_by}) AS prev_rt
            FROM {table}
            WINDOW recent AS (PARTITION BY service, env ORDER BY {order_by} ROWS 20 PRECEDING)))"""


METRIC_COLUMNS = """
    count(*) AS totalLogs, round(avg(responseTime)::DECIMAL(38, 9), 2)::DOUBLE AS avgResponseTime,
    count(*) FILTER (level = 'ERROR') AS errorCount,
    round((errorCount * 100 / totalLogs)::DECIMAL(38, 9), 2)::DOUBLE AS errorRate"""

LOG_COUNTS = "count(*) AS logs, count(*) FILTER (level = 'ERROR') AS errors"

LOG_FIELDS = "timestamp, service, level, message, responseTime, statusCode, host, env"

_INPUT_CTES = {
    "collected": "SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM raw_logs",
    "delivered": "SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM incoming_logs",
    "tickets": """
        SELECT incident_id, service, make_timestamp(epoch_us(started_at)) AS started_at,
            make_timestamp(epoch_us(ended_at)) AS ended_at
        FROM incidents""",
    "latest_delivered": """
        SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY received_at DESC) = 1""",
    "old_and_new": """
        SELECT *, false AS is_new FROM collected
        UNION ALL SELECT *, true FROM latest_delivered ANTI JOIN raw_logs USING (log_id)""",
    "records": """
        SELECT line_id, file_name, line_text, fields, fields->>'timestamp' AS timestamp,
            fields->>'service' AS service, fields->>'level' AS level, fields->>'message' AS message,
            CASE WHEN json_type(fields, 'responseTime') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(fields->>'responseTime' AS DOUBLE) END AS responseTime,
            CASE WHEN json_type(fields, 'statusCode') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(fields->>'statusCode' AS INT) END AS statusCode,
            fields->>'host' AS host, fields->>'env' AS env
        FROM (
            SELECT *, CASE WHEN regexp_matches(line_text, '^[ \t]*[{]') THEN try_cast(line_text AS JSON) END AS fields
            FROM log_lines WHERE ends_with(file_name, '.json') AND regexp_matches(line_text, '[^ \t]'))""",
    "clean": _build_clean_sql("collected"),
    "clean_records": _build_clean_sql("records"),
    "clean_old_and_new": _build_clean_sql("old_and_new"),
    "judged": f"SELECT * FROM {build_scored_sql('clean', 'timestamp, log_id')}",
    "timed": """
        SELECT log_id, service, CASE WHEN env IN ('prod', 'dev') THEN env ELSE 'unknown' END AS env, responseTime
        FROM raw_logs WHERE service IS NOT NULL AND responseTime IS NOT NULL""",
}


def with_input_ctes(query: str) -> str:
    """Prepend the input CTEs that the query references, directly or transitively."""
    ctes: list[str] = []
    for name, cte_sql in reversed(_INPUT_CTES.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS ({cte_sql})")
    return f"WITH {', '.join(ctes)} SELECT * FROM ({query})" if ctes else query
