"""Build small log datasets for individual tests. All services, hosts and messages are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.cleaning import clean_logs
from logweir.schema import COLLECTED_SCHEMA, LOG_FIELDS
from logweir.session import create_local_df

START_TIME = datetime(2024, 2, 27, tzinfo=UTC)
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def log(seconds: float = 0, **fields) -> dict:
    """Build a valid log emitted and received ``seconds`` after ``START_TIME``, with ``fields`` as overrides."""
    defaults = {
        "timestamp": timestamp_at(seconds).replace(tzinfo=None).isoformat(),
        "service": "shop",
        "level": "INFO",
        "message": "served",
        "responseTime": 10.0,
        "statusCode": 200,
        "host": "h1",
        "env": "prod",
        "received_at": timestamp_at(seconds),
    }
    return defaults | fields


def make_log_series(response_times: Iterable[float | None], **fields) -> list[dict]:
    """Build logs one second apart with the given response times."""
    return [
        log(second, responseTime=value, **fields)
        for second, value in enumerate(response_times)
    ]


def assign_log_ids(logs: Iterable[dict]) -> list[dict]:
    """Return the logs with their 1-based position as ``log_id``, preserving existing IDs."""
    return [{"log_id": log_id} | record for log_id, record in enumerate(logs, 1)]


def make_raw_df(spark: SparkSession, logs: Iterable[dict]) -> DataFrame:
    rows = [
        tuple(record[name] for name in COLLECTED_SCHEMA.names)
        for record in assign_log_ids(logs)
    ]
    return create_local_df(spark, rows, COLLECTED_SCHEMA.toDDL())


def make_clean_df(spark: SparkSession, logs: Iterable[dict]) -> DataFrame:
    return clean_logs(make_raw_df(spark, logs), fill_missing=False)


def to_json_line(record: dict) -> str:
    return json.dumps({name: record[name] for name in LOG_FIELDS})


def write_log_file(path: Path, lines: Sequence[dict | str]) -> None:
    """Write a JSON Lines file, serializing log records and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else to_json_line(line) for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in serialized_lines), encoding="utf-8")
