"""Equivalent DuckDB SQL for the queries in :mod:`logweir.plans.incidents`."""

from logweir.plans.inputs_sql import with_input_ctes

INCIDENT_IMPACT = with_input_ctes("""
    SELECT incident_id, tickets.service, count(log_id) AS logs, count(*) FILTER (failed) AS errors,
        count(DISTINCT host) FILTER (failed) AS error_hosts, avg(logged_rt) AS mean_rt,
        min(timestamp) FILTER (failed) AS first_error_at
    FROM tickets LEFT JOIN clean
        ON tickets.service = clean.service AND timestamp >= started_at
        AND timestamp < coalesce(ended_at, 'infinity')
    GROUP BY incident_id, tickets.service""")

INCIDENT_DETECTION_DELAY = with_input_ctes("""
    SELECT incident_id, tickets.service, started_at, count(log_id) AS anomalies, min(timestamp) AS first_anomaly_at,
        (epoch_us(first_anomaly_at) - epoch_us(started_at)) / 1e6 AS delay_seconds
    FROM tickets LEFT JOIN (SELECT * FROM judged WHERE is_anomaly = 1) anomaly
        ON tickets.service = anomaly.service AND timestamp >= started_at
        AND timestamp < coalesce(ended_at, 'infinity')
    GROUP BY incident_id, tickets.service, started_at""")

INCIDENT_ERROR_TRAITS = with_input_ctes("""
    WITH cells AS (
        SELECT service, timestamp, unnest(['env', 'host', 'statusCode']) AS trait,
            unnest([env, host, statusCode::VARCHAR]) AS value
        FROM clean WHERE failed),
    usual AS (
        SELECT service, trait, value, count(*) / sum(count(*)) OVER (PARTITION BY service, trait) AS usual_share
        FROM cells GROUP BY service, trait, value),
    during AS (
        SELECT incident_id, service, trait, value, count(*) AS errors,
            count(*) / sum(count(*)) OVER (PARTITION BY incident_id, trait) AS share
        FROM cells JOIN tickets USING (service)
        WHERE timestamp >= started_at AND timestamp < coalesce(ended_at, 'infinity')
        GROUP BY incident_id, service, trait, value)
    SELECT incident_id,
        (row_number() OVER (PARTITION BY incident_id ORDER BY share - usual_share DESC, trait, value))::INT
            AS position,
        service, trait, value, errors, share, usual_share
    FROM during JOIN usual USING (service, trait, value)
    WHERE errors >= 3 AND share > usual_share QUALIFY position <= 3""")

DETECTOR_THRESHOLD_SWEEP = with_input_ctes("""
    SELECT threshold, count(DISTINCT log_id) AS flagged,
        count(DISTINCT log_id) FILTER (incident_id IS NOT NULL) AS flagged_in_incident,
        count(DISTINCT incident_id) AS incidents_caught
    FROM (SELECT unnest([2, 2.5, 3, 3.5, 4])::DOUBLE AS threshold)
        LEFT JOIN judged ON abs(z_score) > threshold
        LEFT JOIN tickets ON tickets.service = judged.service AND timestamp >= started_at
            AND timestamp < coalesce(ended_at, 'infinity')
    GROUP BY threshold""")
