"""DuckDB SQL equivalents of the plans in :mod:`logweir.plans.metrics`."""

from logweir.plans.inputs_sql import LOG_COUNTS, METRIC_COLUMNS, with_input_ctes

CLEAN_SERVICE_METRICS = with_input_ctes(
    f"SELECT service, env, {METRIC_COLUMNS} FROM clean GROUP BY service, env"
)

SERVICE_TOTALS = f"SELECT service, {METRIC_COLUMNS} FROM raw_logs GROUP BY service"

ENV_LATENCY_SUMMARY = """
    WITH logs AS (SELECT *, 100 * (level IS NOT DISTINCT FROM 'ERROR')::INT AS pct FROM raw_logs),
    by_traffic AS (
        SELECT env, count(*) AS logs, avg(responseTime) AS mean_rt, avg(pct) AS error_pct FROM logs GROUP BY env),
    by_service AS (
        SELECT env, count(*) AS services, avg(rt) AS service_mean_rt, avg(pct) AS service_error_pct
        FROM (SELECT env, avg(responseTime) AS rt, avg(pct) AS pct FROM logs GROUP BY service, env) GROUP BY env)
    SELECT by_traffic.env, logs, services, mean_rt, error_pct, service_mean_rt, service_error_pct
    FROM by_traffic JOIN by_service ON by_traffic.env IS NOT DISTINCT FROM by_service.env"""

INSIGHTS_ROLLUP = with_input_ctes(f"""
    SELECT CASE WHEN service IS NULL THEN 'all' WHEN env IS NULL THEN 'service' ELSE 'service_env' END AS grain,
        service, env, {METRIC_COLUMNS}
    FROM clean GROUP BY ROLLUP (service, env) HAVING count(*) > 0""")

WORST_SERVICES_BY_DAY = with_input_ctes(f"""
    SELECT date, env,
        (row_number() OVER (PARTITION BY date, env ORDER BY errors / logs DESC, errors DESC, service))::INT
            AS position,
        service, logs, errors, 100 * errors / logs AS error_pct
    FROM (SELECT date, env, service, {LOG_COUNTS} FROM clean GROUP BY date, env, service)
    WHERE logs >= 10 AND errors > 0 QUALIFY position <= 5""")

DAY_OVER_DAY_CHANGE = with_input_ctes("""
    WITH daily AS (
        SELECT service, env, date, count(*) AS logs, avg(responseTime) AS mean_rt,
            avg(100 * failed::INT) AS error_pct
        FROM clean GROUP BY service, env, date)
    SELECT today.*, today.logs / earlier.logs AS logs_ratio,
        today.mean_rt / nullif(earlier.mean_rt, 0) AS rt_ratio, earlier.error_pct AS prev_error_pct
    FROM daily today LEFT JOIN daily earlier
        ON today.service = earlier.service AND today.env = earlier.env
        AND today.date::DATE = earlier.date::DATE + 1""")

PROD_VS_STAGING = """
    SELECT service, count(*) FILTER (env = 'prod') AS prod_logs, count(*) FILTER (env = 'staging') AS staging_logs,
        avg(responseTime) FILTER (env = 'prod') AS prod_mean_rt,
        avg(responseTime) FILTER (env = 'staging') AS staging_mean_rt,
        avg(pct) FILTER (env = 'prod') AS prod_error_pct, avg(pct) FILTER (env = 'staging') AS staging_error_pct,
        staging_mean_rt / nullif(prod_mean_rt, 0) AS rt_ratio
    FROM (SELECT *, 100 * (level IS NOT DISTINCT FROM 'ERROR')::INT AS pct FROM raw_logs)
    WHERE service IS NOT NULL AND env IN ('prod', 'staging') GROUP BY service"""

LABEL_STATUS_CODES = """
    SELECT log_id, service, env, responseTime, raw_logs.statusCode, level, timestamp, statusLabel
    FROM raw_logs JOIN status_lookup ON raw_logs.statusCode = status_lookup.statusCode"""

STATUS_LABEL_BREAKDOWN = with_input_ctes(f"""
    SELECT service, env, clean.statusCode, statusLabel, {LOG_COUNTS},
        count(*) / sum(count(*)) OVER (PARTITION BY service, env) AS share
    FROM clean LEFT JOIN status_lookup ON clean.statusCode = status_lookup.statusCode
    GROUP BY service, env, clean.statusCode, statusLabel""")
