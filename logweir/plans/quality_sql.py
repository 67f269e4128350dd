"""DuckDB SQL equivalents of the plans in :mod:`logweir.plans.quality`."""

from logweir.plans.inputs_sql import parse_timestamp_sql, with_input_ctes

ENV_ALLOW_LIST_AUDIT = """
    SELECT env AS raw_env, CASE WHEN env IN ('prod', 'dev') THEN env ELSE 'unknown' END AS clean_env,
        count(*) AS logs, count(DISTINCT service) AS services, count(*) / sum(count(*)) OVER () AS share
    FROM raw_logs GROUP BY env"""

_OUT_OF_DOMAIN_PREDICATES = {
    "timestamp": f"""{parse_timestamp_sql('"timestamp"')} IS NULL""",
    "service": "false",
    "level": "level NOT IN ('INFO', 'WARN', 'ERROR')",
    "message": "false",
    "responseTime": "responseTime < 0",
    "statusCode": "statusCode NOT BETWEEN 100 AND 599",
    "host": "false",
    "env": "env NOT IN ('prod', 'staging', 'dev')",
}

FIELD_QUALITY_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field}' AS field, count(*) AS logs, count(*) - count({field}) AS null_values,
        count(*) FILTER ({field}::VARCHAR = '') AS empty_values, count(DISTINCT {field}) AS distinct_values,
        count({field}) FILTER ({predicate}) AS unexpected_values
    FROM raw_logs""" for field, predicate in _OUT_OF_DOMAIN_PREDICATES.items())

LOG_VOLUME_BY_LEVEL = """
    SELECT service, level, count(*) AS logs, sum(size)::BIGINT AS message_bytes, max(size)::INT AS largest_bytes,
        sum(size) / nullif(sum(sum(size)) OVER (), 0) AS share
    FROM (SELECT *, coalesce(strlen(message), 0) AS size FROM raw_logs) GROUP BY service, level"""

_DELAYS_SUBQUERY = """(
    SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay, delay NOT BETWEEN -60 AND 604800 AS wrong
    FROM clean)"""

ARRIVAL_DELAY_PROFILE = with_input_ctes(f"""
    SELECT service, count(*) AS logs, count(*) FILTER (wrong) AS wrong_clock_logs,
        avg((delay <= 60)::INT) FILTER (NOT wrong) AS within_1m,
        avg((delay <= 600)::INT) FILTER (NOT wrong) AS within_10m,
        avg((delay <= 3600)::INT) FILTER (NOT wrong) AS within_1h,
        avg((delay <= 86400)::INT) FILTER (NOT wrong) AS within_1d,
        max(delay) FILTER (NOT wrong) AS max_delay_seconds
    FROM {_DELAYS_SUBQUERY} GROUP BY service""")

HOST_CLOCK_AUDIT = with_input_ctes(
    f"""
    SELECT host, count(*) AS logs, count(*) FILTER (wrong AND delay < 0) AS ahead_logs,
        count(*) FILTER (wrong AND delay > 0) AS behind_logs, min(received_at) FILTER (wrong) AS first_wrong_at,
        max(received_at) FILTER (wrong) AS last_wrong_at
    FROM {_DELAYS_SUBQUERY} WHERE host IS NOT NULL GROUP BY host HAVING bool_or(wrong)"""
)
