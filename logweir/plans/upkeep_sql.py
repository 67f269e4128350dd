"""DuckDB SQL equivalents of the plans in :mod:`logweir.plans.upkeep`."""

from logweir.plans.inputs_sql import (
    LOG_COUNTS,
    LOG_FIELDS,
    METRIC_COLUMNS,
    build_scored_sql,
    with_input_ctes,
)

DEDUPLICATE_RESENT_LOGS = with_input_ctes(
    f"""
    SELECT *, count(*) OVER (PARTITION BY {LOG_FIELDS}) AS copies FROM collected
    QUALIFY row_number() OVER (PARTITION BY {LOG_FIELDS} ORDER BY received_at, log_id) = 1"""
)

UPSERT_INCOMING_LOGS = with_input_ctes(f"""
    WITH winners AS (
        SELECT * EXCLUDE (side)
        FROM (SELECT *, 0 AS side FROM collected UNION ALL SELECT *, 1 FROM delivered)
        QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY received_at DESC, side) = 1),
    same AS (SELECT log_id, {LOG_FIELDS} FROM winners INTERSECT SELECT log_id, {LOG_FIELDS} FROM raw_logs)
    SELECT *, CASE WHEN log_id IN (SELECT log_id FROM same) THEN 'unchanged'
        WHEN log_id IN (SELECT log_id FROM raw_logs) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM winners""")

MERGE_INCOMING_METRICS = with_input_ctes(f"""
    SELECT service, env, totalLogs, sumResponseTime, errorCount, avgResponseTime, errorRate
    FROM (
        SELECT service, env, sum(responseTime) AS sumResponseTime, {METRIC_COLUMNS}
        FROM clean_old_and_new GROUP BY service, env)""")

BACKFILL_LATE_DAYS = with_input_ctes(f"""
    SELECT date, service, {LOG_COUNTS}, count(DISTINCT host) AS hosts,
        bool_or(bool_or(is_new)) OVER (PARTITION BY date) AS rewritten
    FROM clean_old_and_new GROUP BY date, service""")

RESCORE_AFTER_DELIVERY = with_input_ctes(f"""
    SELECT log_id, later.service, later.env, later.timestamp, later.responseTime,
        CASE WHEN is_new THEN 'new' WHEN later.is_anomaly = 1 THEN 'raised' ELSE 'cleared' END AS verdict
    FROM {build_scored_sql("clean_old_and_new", "timestamp, log_id")} later LEFT JOIN judged earlier USING (log_id)
    WHERE later.is_anomaly <> coalesce(earlier.is_anomaly, 0)""")

# Invariants that compaction must preserve. File counts are omitted because they depend on input partitioning.
LOGS_PER_ARRIVAL_DATE = with_input_ctes("""
    SELECT strftime(received_at, '%Y-%m-%d') AS date, count(*) AS logs, count(DISTINCT log_id) AS distinct_ids,
        min(log_id) AS min_id, max(log_id) AS max_id
    FROM collected GROUP BY date""")

RETENTION_DOWNSAMPLE = with_input_ctes(f"""
    SELECT service, env, count(*) FILTER (kept) AS kept_rows,
        count(DISTINCT date_trunc('hour', received_at)) FILTER (NOT kept) AS summary_rows,
        {LOG_COUNTS}, avg(responseTime) AS mean_rt
    FROM (SELECT *, received_at::DATE >= (max(received_at) OVER ())::DATE - 1 AS kept FROM collected)
    GROUP BY service, env""")
