"""DuckDB SQL equivalents of the plans in :mod:`logweir.plans.messages`."""

from logweir.plans.inputs_sql import LOG_COUNTS, with_input_ctes

_TEMPLATE = "regexp_replace(split_part(message, chr(10), 1), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS template"
_HAS_SERVICE_AND_MESSAGE = "service IS NOT NULL AND message IS NOT NULL"

MESSAGE_TEMPLATES = f"""
    SELECT service, {_TEMPLATE}, {LOG_COUNTS}, count(DISTINCT message) AS variants, min(log_id) AS example_log_id
    FROM raw_logs WHERE {_HAS_SERVICE_AND_MESSAGE} GROUP BY service, template"""

NEW_ERROR_TEMPLATES = with_input_ctes(f"""
    SELECT service, template, count(DISTINCT log_id) AS logs, count(DISTINCT host) AS hosts,
        min(received_at) AS first_received
    FROM (SELECT *, {_TEMPLATE} FROM delivered WHERE level = 'ERROR' AND {_HAS_SERVICE_AND_MESSAGE})
        ANTI JOIN (SELECT service, {_TEMPLATE} FROM raw_logs WHERE level = 'ERROR' AND {_HAS_SERVICE_AND_MESSAGE})
        USING (service, template)
    GROUP BY service, template""")

ENDPOINT_METRICS = rf"""
    WITH requests AS (
        SELECT *, regexp_split_to_array(message, '[ \t\r\n?]') AS words FROM raw_logs
        WHERE {_HAS_SERVICE_AND_MESSAGE} AND regexp_matches(message, '^(GET|HEAD|POST|PUT|PATCH|DELETE|OPTIONS) /'))
    SELECT service, words[1] AS method,
        array_to_string(
            [CASE WHEN regexp_matches(part, '\d') AND NOT regexp_full_match(part, 'v\d+') THEN '{{id}}' ELSE part END
                FOR part IN string_split(words[2], '/')],
            '/') AS route,
        {LOG_COUNTS}, avg(responseTime) AS mean_rt, max(responseTime) AS max_rt, 100 * errors / logs AS error_pct
    FROM requests GROUP BY service, method, route"""

TRACE_HOTSPOTS = r"""
    WITH traces AS (
        SELECT *, regexp_split_to_array(
            regexp_replace(message[strpos(message, chr(10)):], '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g'),
            '[\r\n][ \t]*') AS lines
        FROM raw_logs WHERE level = 'ERROR' AND service IS NOT NULL AND contains(message, chr(10))),
    frames AS (
        SELECT log_id, service, host, frame, place = min(place) OVER (PARTITION BY log_id) AS is_top
        FROM (SELECT *, unnest(lines) AS frame, generate_subscripts(lines, 1) AS place FROM traces)
        WHERE frame <> '')
    SELECT service, frame, count(DISTINCT log_id) AS errors, count(*) FILTER (is_top) AS on_top,
        count(DISTINCT host) AS hosts
    FROM frames GROUP BY service, frame"""

SEARCH_WITH_CONTEXT = with_input_ctes(
    """
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY service, host ORDER BY timestamp, log_id) AS place
        FROM clean WHERE host IS NOT NULL),
    wanted AS (
        SELECT log_id AS hit_log_id, service, host, unnest([-2, -1, 0, 1, 2]) AS distance, place
        FROM placed WHERE contains(translate(message, 'TIMEDOU', 'timedou'), 'timed out'))
    SELECT hit_log_id, distance, log_id, placed.service, placed.host, timestamp, level, message
    FROM wanted JOIN placed
        ON placed.service = wanted.service AND placed.host = wanted.host AND placed.place = wanted.place + distance"""
)

SERVICE_DEPENDENCY_MAP = rf"""
    WITH RECURSIVE direct AS (
        SELECT service, dependency, {LOG_COUNTS}
        FROM (SELECT *, unnest(list_distinct(regexp_split_to_array(message, '[ \t\r\n]'))) AS dependency FROM raw_logs)
        WHERE service NOT IN ('', dependency) AND dependency IN (SELECT service FROM raw_logs WHERE service <> '')
        GROUP BY service, dependency),
    walks AS (
        SELECT service, dependency, 1 AS hops FROM direct
        UNION
        SELECT walks.service, direct.dependency, hops + 1 FROM walks JOIN direct ON direct.service = walks.dependency
        WHERE hops < (SELECT count(DISTINCT service) FROM direct)),
    chains AS (SELECT service, dependency, min(hops) AS hops FROM walks WHERE service <> dependency GROUP BY ALL)
    SELECT service, dependency, hops, coalesce(logs, 0) AS logs, coalesce(errors, 0) AS errors,
        EXISTS (FROM chains back WHERE back.service = chains.dependency AND back.dependency = chains.service) AS mutual
    FROM chains LEFT JOIN direct USING (service, dependency)"""

ERROR_PRECURSORS = with_input_ctes(f"""
    WITH cases AS (SELECT service, host, timestamp, {_TEMPLATE} FROM clean WHERE NOT failed AND {_HAS_SERVICE_AND_MESSAGE}),
    leads AS (
        SELECT service, template, (
            SELECT min(epoch_us(later.timestamp)) FROM clean later
            WHERE later.failed AND later.service = cases.service AND later.host = cases.host
                AND epoch_us(later.timestamp) - epoch_us(cases.timestamp) BETWEEN 1 AND 60000000
            ) - epoch_us(timestamp) AS lead
        FROM cases WHERE host IS NOT NULL)
    SELECT service, template, count(*) AS logs, count(lead) AS followed_logs, avg(lead) / 1e6 AS mean_lead_seconds,
        count(lead) / count(*) / nullif(sum(count(lead)) OVER whole / sum(count(*)) OVER whole, 0) AS lift
    FROM leads GROUP BY service, template WINDOW whole AS (PARTITION BY service)""")
