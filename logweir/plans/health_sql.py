"""Equivalent DuckDB SQL for the queries in :mod:`logweir.plans.health`."""

from logweir.plans.inputs_sql import LOG_COUNTS, with_input_ctes

_PRODUCTION_HOURLY_CTE = f"""
    hourly AS (
        SELECT service, hour_start, {LOG_COUNTS} FROM clean WHERE env = 'prod' GROUP BY service, hour_start)"""

HOURLY_THROUGHPUT = with_input_ctes("""
    SELECT service, env, date, hour, count(*) AS logs, count(*) / 3600 AS logs_per_second,
        max(in_second) AS peak_second_logs, count(*) FILTER (failed) AS errors, avg(responseTime) AS mean_rt
    FROM (
        SELECT *, count(*) OVER (PARTITION BY service, env, date_trunc('second', timestamp)) AS in_second
        FROM clean)
    GROUP BY service, env, date, hour""")

PEAK_CONCURRENCY = with_input_ctes(
    """
    WITH changes AS (
        SELECT service, env, unnest([1, -1]) AS step,
            unnest([timestamp - to_microseconds(round(responseTime * 1000)::BIGINT), timestamp]) AS peak_at
        FROM clean WHERE responseTime BETWEEN 0.001 AND 86400000)
    SELECT * FROM (
        SELECT service, env, count(*) OVER (PARTITION BY service, env) // 2 AS requests,
            (sum(step) OVER (PARTITION BY service, env ORDER BY peak_at))::BIGINT AS peak_in_flight, peak_at
        FROM changes)
    QUALIFY row_number() OVER (PARTITION BY service, env ORDER BY peak_in_flight DESC, peak_at) = 1"""
)

TRAFFIC_DROPS_AND_SURGES = with_input_ctes("""
    WITH hourly AS (SELECT service, hour_start, count(*) AS logs FROM clean GROUP BY service, hour_start),
    earlier AS (SELECT service, hour_start + to_hours(unnest([24, 48, 72])) AS hour_start, logs FROM hourly),
    usual AS (
        SELECT service, hour_start, list(logs ORDER BY logs DESC)[2] AS usual_logs
        FROM earlier SEMI JOIN hourly USING (hour_start) GROUP BY service, hour_start),
    compared AS (
        SELECT service, hour_start, coalesce(logs, 0) AS logs, usual_logs
        FROM usual LEFT JOIN hourly USING (service, hour_start))
    SELECT *, CASE WHEN logs >= 3 * usual_logs THEN 'surge' WHEN 3 * logs <= usual_logs THEN 'drop' END AS kind
    FROM compared WHERE usual_logs > 0 AND kind IS NOT NULL""")

SILENT_PERIODS = with_input_ctes("""
    SELECT service, lag(timestamp) OVER (PARTITION BY service ORDER BY timestamp) AS last_seen,
        timestamp AS next_seen, (epoch_us(next_seen) - epoch_us(last_seen)) / 1e6 AS silent_seconds
    FROM clean WHERE env = 'prod' QUALIFY silent_seconds > 1800""")

ERROR_BUDGET_BURN = with_input_ctes(
    f"""
    WITH {_PRODUCTION_HOURLY_CTE}
    SELECT *, errors / logs / 0.05 AS burn_1h, sum(errors) OVER six / sum(logs) OVER six / 0.05 AS burn_6h,
        sum(errors) OVER (PARTITION BY service ORDER BY hour_start)
            / sum(logs) OVER (PARTITION BY service) / 0.05 AS budget_used
    FROM hourly WINDOW six AS (PARTITION BY service ORDER BY hour_start RANGE INTERVAL 5 HOUR PRECEDING)"""
)

ERROR_STREAKS = with_input_ctes("""
    WITH placed AS (
        SELECT *, row_number() OVER series AS place, lead(timestamp) OVER series AS next_at,
            place - row_number() OVER (PARTITION BY service, env, failed ORDER BY timestamp, log_id) AS run
        FROM clean WINDOW series AS (PARTITION BY service, env ORDER BY timestamp, log_id))
    SELECT arg_min(log_id, place) AS first_log_id, service, env, min(timestamp) AS started_at,
        max(timestamp) AS ended_at, count(*) AS errors, arg_max_null(next_at, place) AS recovered_at
    FROM placed WHERE failed GROUP BY service, env, run HAVING count(*) >= 3""")

HOST_HEALTH_VS_PEERS = f"""
    WITH hosts AS (
        SELECT service, host, {LOG_COUNTS}, sum(responseTime) AS total_rt, count(responseTime) AS measured
        FROM raw_logs WHERE service IS NOT NULL AND host IS NOT NULL GROUP BY service, host),
    compared AS (
        SELECT service, host, logs, errors / logs AS error_share,
            sum(errors) OVER peers / sum(logs) OVER peers AS peer_error_share, total_rt / measured AS mean_rt,
            sum(total_rt) OVER peers / sum(measured) OVER peers AS peer_mean_rt
        FROM hosts WINDOW peers AS (
            PARTITION BY service ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
    SELECT *, coalesce(
        logs >= 10 AND peer_error_share > 0 AND peer_error_share < 1
            AND error_share - peer_error_share > 3 * sqrt(peer_error_share * (1 - peer_error_share) / logs),
        false) AS failing
    FROM compared"""

SERVICE_ERROR_CORRELATION = with_input_ctes(f"""
    WITH {_PRODUCTION_HOURLY_CTE}, shares AS (SELECT service, hour_start, errors / logs AS share FROM hourly)
    SELECT a.service AS service_a, b.service AS service_b, count(*) AS shared_hours,
        CASE WHEN min(a.share) < max(a.share) AND min(b.share) < max(b.share) THEN corr(a.share, b.share) END
            AS correlation
    FROM shares a JOIN shares b ON a.hour_start = b.hour_start AND a.service < b.service
    GROUP BY a.service, b.service HAVING count(*) >= 10""")

CO_FAILING_SERVICE_GROUPS = with_input_ctes(f"""
    WITH RECURSIVE {_PRODUCTION_HOURLY_CTE},
    failing AS (SELECT * FROM hourly WHERE errors >= 3 AND 2 * errors >= logs),
    linked AS (
        SELECT a.service, b.service AS other
        FROM failing a JOIN failing b ON a.hour_start = b.hour_start AND a.service <> b.service
        GROUP BY a.service, b.service HAVING count(*) >= 2),
    reached AS (
        SELECT DISTINCT service, service AS other FROM hourly
        UNION SELECT reached.service, linked.other FROM reached JOIN linked ON linked.service = reached.other)
    SELECT service, (SELECT count(*) FROM linked WHERE linked.service = reached.service) AS links,
        min(other) AS group_name, count(*) AS group_size
    FROM reached GROUP BY service""")
