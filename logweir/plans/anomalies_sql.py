"""DuckDB reference SQL for the queries in :mod:`logweir.plans.anomalies`."""

from logweir.plans.inputs_sql import build_scored_sql, with_input_ctes

_FLAG_COUNTS = "count(*) AS logs, sum(is_anomaly)::BIGINT AS anomalies, sum(is_spike)::BIGINT AS spikes"

ENRICHED_CLEAN_LOGS = with_input_ctes("""
    SELECT log_id, service, env, timestamp, responseTime, mean_rt, std_rt, z_score, is_anomaly, prev_rt, delta, is_spike
    FROM judged""")

CLEAN_LATENCY_ANOMALIES = with_input_ctes("""
    SELECT log_id, service, env, timestamp, host, responseTime, mean_rt, std_rt, z_score
    FROM judged WHERE is_anomaly = 1""")

LATENCY_SPIKES = with_input_ctes(
    """
    SELECT log_id, service, env, timestamp, responseTime, prev_rt, delta FROM judged WHERE is_spike = 1"""
)

TOP_ANOMALIES = with_input_ctes("""
    SELECT service,
        (row_number() OVER (PARTITION BY service ORDER BY round(abs(z_score), 6) DESC, log_id))::INT AS position,
        log_id, env, timestamp, responseTime, z_score
    FROM judged WHERE is_anomaly = 1 QUALIFY position <= 10""")

ANOMALIES_OVER_TIME = with_input_ctes(
    f"""
    SELECT service, env, date, hour, {_FLAG_COUNTS} FROM judged GROUP BY service, env, date, hour"""
)

ERROR_RATE_ANOMALIES = with_input_ctes(f"""
    WITH hourly AS (
        SELECT service, env, hour_start, count(*) AS logs, 100 * count(*) FILTER (failed) / logs AS responseTime
        FROM clean GROUP BY service, env, hour_start)
    SELECT service, env, hour_start, logs, responseTime AS error_pct, mean_rt AS mean_pct, std_rt AS std_pct,
        z_score
    FROM {build_scored_sql("hourly", "hour_start")} WHERE is_anomaly = 1""")

ANOMALY_EPISODES = with_input_ctes("""
    WITH marked AS (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY service, env ORDER BY timestamp)
            + INTERVAL 10 MINUTE AS opens
        FROM judged WHERE is_anomaly = 1)
    SELECT service, env, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS anomalies,
        count(DISTINCT host) AS hosts, max(responseTime) AS max_rt
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY service, env ORDER BY timestamp) AS episode
        FROM marked)
    GROUP BY service, env, episode""")

ANOMALY_ERROR_CONTEXT = with_input_ctes(
    """
    WITH errors AS (
        SELECT *, count(*) OVER (PARTITION BY service, env ORDER BY timestamp) AS so_far FROM clean WHERE failed
        QUALIFY log_id = max(log_id) OVER (PARTITION BY service, env, timestamp))
    SELECT anomaly.log_id, anomaly.service, anomaly.env, anomaly.timestamp,
        coalesce(latest.so_far, 0) - coalesce(too_old.so_far, 0) AS recent_errors,
        latest.log_id AS last_error_id, latest.timestamp AS last_error_at, latest.message AS last_error_message
    FROM (SELECT *, timestamp - INTERVAL 5 MINUTE AS since FROM judged WHERE is_anomaly = 1) anomaly
        ASOF LEFT JOIN errors latest
            ON latest.service = anomaly.service AND latest.env = anomaly.env AND anomaly.timestamp > latest.timestamp
        ASOF LEFT JOIN errors too_old
            ON too_old.service = anomaly.service AND too_old.env = anomaly.env AND since > too_old.timestamp"""
)

FLAGS_BY_STATUS_LABEL = with_input_ctes(
    f"""
    SELECT service, statusLabel, {_FLAG_COUNTS}, sum(is_anomaly * is_spike)::BIGINT AS both_flags
    FROM judged LEFT JOIN status_lookup USING (statusCode) GROUP BY service, statusLabel"""
)
