"""Equivalent DuckDB SQL for the queries in :mod:`logweir.plans.files`."""

from logweir.plans.inputs_sql import (
    LOG_FIELDS,
    METRIC_COLUMNS,
    parse_timestamp_sql,
    build_scored_sql,
    with_input_ctes,
)

INGEST_JSON_LOGS = with_input_ctes(f"SELECT {LOG_FIELDS} FROM records")

INFER_LOG_SCHEMA = with_input_ctes(f"""
    WITH found AS (
        SELECT field, nullif(replace(json_type(fields, '/' || field), 'UBIGINT', 'BIGINT'), 'NULL') AS kind
        FROM (SELECT fields, unnest(json_keys(fields)) AS field FROM records))
    SELECT field,
        CASE string_agg(DISTINCT kind ORDER BY kind)
            WHEN 'BIGINT' THEN 'long' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT,DOUBLE' THEN 'double'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array'
            ELSE 'string' END AS data_type,
        count(kind) AS filled, list_contains(string_split('{LOG_FIELDS}', ', '), field) AS declared
    FROM found GROUP BY field""")

CLEAN_LOGS_JOB = with_input_ctes(f"SELECT {LOG_FIELDS}, date, hour FROM clean_records")

SERVICE_METRICS_JOB = with_input_ctes(
    f"SELECT service, env, {METRIC_COLUMNS} FROM records GROUP BY service, env"
)

ANOMALY_DETECTION_JOB = with_input_ctes(
    f"""
    SELECT service, env, responseTime, timestamp, level, mean_rt, std_rt, z_score, is_anomaly,
        prev_rt, delta, is_spike
    FROM {build_scored_sql("records", "timestamp NULLS FIRST, responseTime NULLS FIRST, level NULLS FIRST, line_id")}"""
)

LAYOUT_JOIN_SKEW_JOB = with_input_ctes("""
    SELECT service, count(*) AS logs, count(statusLabel) AS labelled_logs
    FROM records LEFT JOIN status_lookup USING (statusCode) GROUP BY service""")

LOGS_END_TO_END = with_input_ctes(
    f"""
    SELECT service, env, {METRIC_COLUMNS}, sum(is_anomaly)::BIGINT AS anomalies, sum(is_spike)::BIGINT AS spikes
    FROM {build_scored_sql("clean_records", "timestamp, responseTime, line_id")} GROUP BY service, env"""
)

QUARANTINE_BAD_LINES = with_input_ctes(f"""
    SELECT line_id, file_name, line_text,
        CASE WHEN fields IS NULL THEN 'not_json' WHEN timestamp IS NULL THEN 'no_timestamp'
            WHEN {parse_timestamp_sql('"timestamp"')} IS NULL THEN 'bad_timestamp' ELSE 'no_service' END AS reason
    FROM records ANTI JOIN clean_records USING (line_id)""")

RESUMABLE_FILE_INGEST = with_input_ctes("""
    SELECT line.file_name, count(record.line_id) AS records, count(kept.line_id) AS loaded,
        count(record.line_id) - count(kept.line_id) AS dropped,
        min(kept.timestamp) AS first_time, max(kept.timestamp) AS last_time
    FROM log_lines line
        LEFT JOIN records record ON record.line_id = line.line_id
        LEFT JOIN clean_records kept ON kept.line_id = line.line_id
    WHERE ends_with(line.file_name, '.json') GROUP BY line.file_name""")
