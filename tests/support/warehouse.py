"""Build a small test warehouse of edge-case rows. All names, messages and malformed lines are synthetic."""

import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from logweir.schema import COLLECTED_SCHEMA
from tests.support.logs import (
    DAY_SECONDS,
    HOUR_SECONDS,
    to_json_line,
    timestamp_at,
    log,
    assign_log_ids,
)

_HISTORY_DAYS = 5
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_SCHEMAS = {
    "raw_logs": to_arrow_schema(COLLECTED_SCHEMA),
    "incoming_logs": to_arrow_schema(COLLECTED_SCHEMA),
    "log_lines": pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
    ),
    "status_lookup": pa.schema({"statusCode": pa.int64(), "statusLabel": pa.string()}),
    "dashboard_picks": pa.schema(
        {"pick_id": pa.int64(), "service": pa.string(), "env": pa.string()}
    ),
    "incidents": pa.schema(
        {
            "incident_id": pa.int64(),
            "service": pa.string(),
            "started_at": _TIMESTAMP_TYPE,
            "ended_at": _TIMESTAMP_TYPE,
        }
    ),
}

_SERVICES = ("shop", "shop", "cart", "mail", "a/b:c=d")
_MESSAGES = (
    "served",
    "GET /v2/orders/{n} answered",
    "POST /v10/carts/x{n}/items?page=2 accepted",
    "call to cart Timed Out after {n} ms",
    "mail failed\n  in load, line {n}\r\n\n  in parse, line 3\n\tin load, line 9",
)
_DIRTY_VALUES = {
    "timestamp": [
        None,
        "",
        "soon",
        "2024-02-30T10:00:00",
        "2024-02-28",
        "0001-01-02T00:00:00Z",
        "9999-12-30T23:59:59.999999",
        "1969-12-31T23:59:59.5",
        "1970-01-01 00:00:00",
        "2025-02-28T10:00:00Z",
        "2024-02-28T23:30:00.123456789-05:30",
    ],
    "service": [
        None,
        "",
        " ",
        "SHOP",
        "shop ",
        "042",
        "a%2Fb",
        "[x]*",
        "倉庫",
        "long-" * 200,
    ],
    "level": [None, "", "error", "ERROR ", "FATAL"],
    "message": [
        None,
        "",
        "\n",
        'said "größe" 倉庫 📦 ٣\ttwice\\',
        "long " * 4000 + "timed out",
        "tımed out",
    ],
    "responseTime": [None, 0.0, -3.5, 10.0, 500.0, 2000.0, 3_600_000.0],
    "statusCode": [None, 0, -1, 999],
    "host": [None, "", "-", "::1"],
    "env": [None, "", "PROD", "prod ", "042"],
}
_MALFORMED_LINES = (
    "",
    " \t",
    "{broken",
    "}",
    "null",
    "17",
    '[{"service": "shop"}, {"service": "cart"}]',
    '{"service": "shop"} trailing',
    '{"service": "shop", "responseTime": "12.5", "statusCode": "fine", "extra": {"a": [1]}}',
    '{"timestamp": "2024-02-28T10:00:00", "service": 7, "statusCode": 200.5, "extra": [1], "flag": true}',
    "{}",
)


def write_warehouse(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write all warehouse tables. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = _generate_historical_logs(rng)
    picks = [
        ("shop", "prod"),
        ("shop", "prod"),
        ("a/b:c=d", "dev"),
        ("shop", "042"),
        ("", "prod"),
        (None, None),
    ]
    labels = {200: "ok", 204: "ok", 500: "server_error", 418: "never_logged"}
    return {
        "raw_logs": history,
        "incoming_logs": _generate_incoming_logs(rng, history),
        "log_lines": _lines(rng, history),
        "status_lookup": [
            {"statusCode": code, "statusLabel": label} for code, label in labels.items()
        ],
        "dashboard_picks": [
            {"pick_id": i, "service": name, "env": env}
            for i, (name, env) in enumerate(picks)
        ],
        "incidents": _generate_incidents(),
    }


def _generate_request_log(rng: random.Random, day: int) -> dict:
    """Generate a log with a coarse timestamp, so ties and gaps of exactly 5, 10 or 60 minutes are common."""
    hour = rng.choice([0, 1, 2, 9, 10, 11, 23])
    seconds = day * DAY_SECONDS + hour * HOUR_SECONDS + 150 * rng.randrange(24)
    is_error = rng.random() < (0.8 if (day, hour) in {(1, 9), (4, 10)} else 0.1)
    record = log(
        seconds,
        service=rng.choice(_SERVICES),
        level="ERROR" if is_error else rng.choice(["INFO", "INFO", "WARN"]),
        message=rng.choice(_MESSAGES).format(n=rng.randrange(50)),
        responseTime=round(rng.lognormvariate(4 if day < 3 else 6, 1), 2),
        statusCode=500 if is_error else rng.choice([200, 204, 404]),
        host=f"h{rng.randrange(3)}",
        env=rng.choice(["prod", "prod", "prod", "staging", "dev"]),
        received_at=timestamp_at(
            min(
                seconds + rng.choice([0, 2, 600, 601, 90_000]),
                _HISTORY_DAYS * DAY_SECONDS - 1,
            )
        ),
    )
    return record | {
        field: rng.choice(values)
        for field, values in _DIRTY_VALUES.items()
        if rng.random() < 0.04
    }


def _generate_historical_logs(rng: random.Random) -> list[dict]:
    """Generate five days of logs. A third duplicate one record, and some are redelivered about an hour apart."""
    requests = [
        _generate_request_log(rng, rng.randrange(_HISTORY_DAYS)) for _ in range(2000)
    ]
    redeliveries = [
        requests[0] | {"received_at": timestamp_at(seconds)}
        for seconds in (0, 3600, 7200, 10_801)
    ]
    duplicates = [
        log(2 * DAY_SECONDS, level="ERROR", message="stuck", responseTime=0.1)
    ] * 1000
    logs = [*requests, *redeliveries, *duplicates]
    rng.shuffle(logs)
    return assign_log_ids(logs)


def _generate_incoming_logs(rng: random.Random, history: list[dict]) -> list[dict]:
    """Generate new and late-arriving logs, updates, duplicates, and modified or unmodified historical redeliveries."""
    now = timestamp_at(_HISTORY_DAYS * DAY_SECONDS)
    later = timestamp_at((_HISTORY_DAYS + 1) * DAY_SECONDS)
    days = [_HISTORY_DAYS] * 300 + [rng.randrange(_HISTORY_DAYS) for _ in range(60)]
    new_logs = [
        _generate_request_log(rng, day) | {"log_id": 10_000 + i, "received_at": now}
        for i, day in enumerate(days)
    ]
    return [
        *new_logs,
        *new_logs[:10],
        *(
            record | {"message": None, "level": "ERROR", "received_at": later}
            for record in new_logs[5:20]
        ),
        *(
            record | {"message": "disk 7 is full", "level": "ERROR", "received_at": now}
            for record in history[:20]
        ),
        *(record | {"received_at": now} for record in history[20:30]),
        *(record | {"host": "tied"} for record in history[30:40]),
    ]


def _lines(rng: random.Random, history: list[dict]) -> list[dict]:
    file_names = ["big.json"] * 5 + [
        "app-1.json",
        "app-2.json",
        "app-2.json.tmp",
        "app.JSON",
    ]
    lines = [(rng.choice(file_names), to_json_line(record)) for record in history]
    lines += [("app-1.json", text) for text in _MALFORMED_LINES * 2] + [
        ("blank.json", " ")
    ]
    return [
        {"line_id": i, "file_name": name, "line_text": text}
        for i, (name, text) in enumerate(lines)
    ]


def _generate_incidents() -> list[dict]:
    """Generate incidents for both high-error hours, plus overlapping, open, reversed, empty and incomplete ones."""
    first_start = 33 * HOUR_SECONDS
    second_start = 106 * HOUR_SECONDS
    incidents = [
        (name, timestamp_at(start), timestamp_at(start + HOUR_SECONDS))
        for name in _SERVICES[1:]
        for start in (first_start, second_start)
    ]
    incidents += [
        ("shop", timestamp_at(first_start + 600), timestamp_at(3 * DAY_SECONDS)),
        ("cart", timestamp_at(second_start), None),
        ("mail", timestamp_at(second_start), timestamp_at(first_start)),
        ("mail", timestamp_at(600), timestamp_at(600)),
        ("mail", None, timestamp_at(second_start)),
        (None, timestamp_at(0), None),
        ("unheard-of", timestamp_at(0), None),
    ]
    columns = _SCHEMAS["incidents"].names
    return [
        dict(zip(columns, (incident_id, *incident), strict=True))
        for incident_id, incident in enumerate(incidents)
    ]
