"""Equivalent DuckDB SQL for the non-iterative queries in :mod:`logweir.plans.latency`."""

from logweir.plans.inputs_sql import with_input_ctes

LATENCY_PERCENTILES = with_input_ctes("""
    SELECT service, env, measured, ascending[(50 * measured + 99) // 100] AS p50,
        ascending[(95 * measured + 99) // 100] AS p95, ascending[(99 * measured + 99) // 100] AS p99,
        ascending[-1] AS max_rt
    FROM (
        SELECT service, env, count(*) AS measured, list(responseTime ORDER BY responseTime) AS ascending
        FROM timed GROUP BY service, env)""")

_BUCKET_BOUNDS = "[10, 25, 50, 100, 250, 500, 1000, 2000, 5000, NULL]"

LATENCY_HISTOGRAM = with_input_ctes(f"""
    WITH cumulative AS (
        SELECT service, bucket, upper_ms, count(*) AS total,
            count(*) FILTER (upper_ms IS NULL OR responseTime <= upper_ms) AS answered
        FROM (SELECT *, unnest(range(1, 11))::INT AS bucket, unnest({_BUCKET_BOUNDS}) AS upper_ms FROM timed)
        GROUP BY service, bucket, upper_ms)
    SELECT service, bucket, upper_ms,
        answered - lag(answered, 1, 0) OVER (PARTITION BY service ORDER BY bucket) AS logs,
        answered / total AS cumulative_share
    FROM cumulative""")

LATENCY_DRIFT = with_input_ctes(f"""
    WITH cumulative AS (
        SELECT service, is_new, bucket, count(*) AS total,
            count(*) FILTER (upper_ms IS NULL OR responseTime <= upper_ms) AS answered
        FROM (SELECT *, unnest(range(10)) AS bucket, unnest({_BUCKET_BOUNDS}) AS upper_ms FROM old_and_new)
        WHERE responseTime IS NOT NULL GROUP BY service, is_new, bucket),
    shares AS (
        SELECT *, (answered - lag(answered, 1, 0) OVER (PARTITION BY service, is_new ORDER BY bucket) + 0.5)
            / (total + 5) AS share
        FROM cumulative)
    SELECT service, past.total AS logs_before, fresh.total AS logs_after,
        sum((fresh.share - past.share) * ln(fresh.share / past.share)) AS psi,
        max(abs(fresh.answered / fresh.total - past.answered / past.total)) AS max_gap
    FROM shares past JOIN shares fresh USING (service, bucket)
    WHERE fresh.is_new AND NOT past.is_new GROUP BY service, past.total, fresh.total""")

APDEX_BY_DAY = with_input_ctes("""
    SELECT service, env, date, count(*) AS requests, count(*) FILTER (points = 2) AS satisfied,
        count(*) FILTER (points = 1) AS tolerated, avg(points) / 2 AS apdex
    FROM (
        SELECT *, CASE WHEN failed OR logged_rt > 2000 THEN 0 WHEN logged_rt > 500 THEN 1 ELSE 2 END AS points
        FROM clean WHERE logged_rt IS NOT NULL)
    GROUP BY service, env, date""")

SLOWEST_REQUESTS = with_input_ctes("""
    SELECT env, (row_number() OVER (PARTITION BY env ORDER BY responseTime DESC, timestamp, log_id))::INT
            AS position,
        log_id, service, host, timestamp, logged_status AS statusCode, responseTime, message
    FROM clean WHERE logged_rt IS NOT NULL QUALIFY position <= 100""")

ROBUST_LATENCY_OUTLIERS = with_input_ctes("""
    WITH centred AS (SELECT *, median(responseTime) OVER (PARTITION BY service, env) AS median_rt FROM timed)
    SELECT *, 0.6745::DOUBLE * (responseTime - median_rt) / nullif(mad_rt, 0) AS score
    FROM (SELECT *, median(abs(responseTime - median_rt)) OVER (PARTITION BY service, env) AS mad_rt FROM centred)
    WHERE abs(score) > 3.5""")

TRAILING_DAY_ANOMALIES = with_input_ctes("""
    SELECT log_id, service, env, timestamp, responseTime, count(*) OVER baseline AS baseline_logs,
        avg(responseTime) OVER baseline AS mean_rt, stddev_samp(responseTime) OVER baseline AS std_rt,
        (responseTime - mean_rt) / nullif(std_rt, 0) AS z_score
    FROM clean
    WINDOW baseline AS (
        PARTITION BY service, env ORDER BY timestamp
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY baseline_logs >= 10 AND abs(z_score) > 3
        AND min(responseTime) OVER baseline < max(responseTime) OVER baseline""")
