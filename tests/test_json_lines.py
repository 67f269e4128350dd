"""Tests for reading JSON Lines. The malformed lines are synthetic."""

import json
import random

import pytest

from logweir.jobs.ingest import discover_schema, quarantine
from logweir.schema import LOG_FIELDS, LOG_SCHEMA
from logweir.session import create_local_df
from logweir.sources.json_lines import read_logs, write_logs
from logweir.sources.json_records import parse_lines, parse_objects
from tests.support.logs import log, make_raw_df, write_log_file
from tests.support.results import assert_same_rows, records, collect_sorted_tuples

VALID_OBJECT_CASES = {
    ' {"env": " Prod ", "service": "caf\\u00e9", "other": 1} ': {
        "env": " Prod ",
        "service": "café",
    },
    '{"responseTime": 12, "statusCode": -1}': {"responseTime": 12.0, "statusCode": -1},
    '{"responseTime": "12.5", "statusCode": 200, "host": "h"}': {
        "statusCode": 200,
        "host": "h",
    },
    '{"responseTime": 1.25e2, "statusCode": "200"}': {"responseTime": 125.0},
    '{"responseTime": "NaN", "statusCode": 200.0, "level": ""}': {"level": ""},
    '{"responseTime": true, "statusCode": 3000000000}': {},
    '{"responseTime": {"ms": 1}, "statusCode": [200], "env": "dev"}': {"env": "dev"},
    '{"service": 7, "level": true, "message": {"a":[1,null]}, "host": null}': {
        "service": "7",
        "level": "true",
        "message": '{"a":[1,null]}',
    },
    '{"service": "first", "service": "last", "statusCode": 200, "statusCode": "x"}': {
        "service": "last"
    },
    '{"Service": "shop", "nested": {"service": "shop"}}': {},
    '{"service":"a","responseTime":{"k":1,"k":2}}': {"service": "a"},
    '{"service": 1.50, "host": 1e2, "env": 12345678901234567890.123}': {
        "service": "1.50",
        "host": "1e2",
        "env": "12345678901234567890.123",
    },
    '{"service": 1.50, "host": [1e2,{"7":-0.10}], "env": "a\\"1.0"}': {
        "service": "1.50",
        "host": '[1e2,{"7":-0.10}]',
        "env": 'a"1.0',
    },
    '{"message": "{null, ", "subservice": "x", "level": "null", "env": "service"}': {
        "message": "{null, ",
        "level": "null",
        "env": "service",
    },
    "{}": {},
}
NON_OBJECT_LINES = [
    "plain text",
    "null",
    "17",
    '"quoted"',
    "[]",
    '[{"service": "shop"}]',
    '{"service": "shop", "level": "IN',
    '{"service": "shop", "statusCode": 200',
    '{"service": "shop"} trailing',
    '{"service": "shop"}}',
    '{"service": "shop"}{"service": "cart"}',
    '{"service": "shop"},{"service": "cart"}',
    '{"service": "shop"},"level": "INFO"',
    '{"service": "shop"}]}',
    '{"service": "shop",}',
    '{"service": "shop", "message": "bad \\q escape"}',
    '{"service": "shop", "responseTime": NaN}',
    "{'service': 'shop'}",
    '{"service":"a","timestamp":"2024-02-28T10:00:00"}],"ended":true} junk',
    '{"service":"a"}],"x":[1',
    '{"service":"a"},{}]} junk',
    '],"records":[{"service":"b"}',
    '{"service": "a", 1: 2}',
    '{"service": "a", "statusCode": 007}',
    '{"service": "a", "responseTime": 1.}',
    '{"service": "raw\ttab"}',
]


def parse_to_dicts(spark, lines):
    """Map each line to its non-null fields, or to None if it is not a JSON object."""
    rows = records(
        parse_lines(
            create_local_df(spark, [(line,) for line in lines], "line_text string")
        )
    )
    fields_by_line = {}
    for row in rows:
        non_null = {name: row[name] for name in LOG_FIELDS if row[name] is not None}
        fields_by_line[row["line_text"]] = (
            non_null if row["is_object"] or non_null else None
        )
    return fields_by_line


def test_type_mismatch_does_not_affect_other_fields(spark):
    assert parse_to_dicts(spark, VALID_OBJECT_CASES) == VALID_OBJECT_CASES


def test_non_object_lines_yield_no_fields(spark):
    assert parse_to_dicts(spark, NON_OBJECT_LINES) == dict.fromkeys(NON_OBJECT_LINES)


def test_non_object_lines_are_excluded_from_schema_and_quarantined(spark, tmp_path):
    lines_df = create_local_df(
        spark, [(line,) for line in NON_OBJECT_LINES], "line_text string"
    )
    assert parse_objects(lines_df).isEmpty()
    assert quarantine(lines_df, str(tmp_path)).counts["not_json"] == len(
        NON_OBJECT_LINES
    )


def test_fuzzed_lines_match_strict_parser(spark):
    rng, expected = random.Random(1), {}
    for _ in range(5000):
        line = '{"service": "a1", "statusCode": 200, "x": true, "responseTime": -1.5e2}'
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line))
            line = (
                line[:pos]
                + rng.choice(["", *'{}[]",:\\ \t0-.eun'])
                + line[pos + rng.randint(0, 1) :]
            )
        try:
            fields = json.loads(line)
        except ValueError:
            expected[line] = None
            continue
        field_types = {
            "service": (str,),
            "statusCode": (int,),
            "responseTime": (int, float),
        }
        expected[line] = {
            name: fields[name]
            for name in field_types
            if type(fields.get(name)) in field_types[name]
        }
    assert parse_to_dicts(spark, expected) == expected


def test_parses_lines_with_thousands_of_fields_or_escapes(spark):
    wide = {f"field{i}": i for i in range(20_000)} | {"service": "wide"}
    escaped = {"message": '"\n' * 50_000, "statusCode": 500}
    expected = {json.dumps(wide): {"service": "wide"}, json.dumps(escaped): escaped}
    assert parse_to_dicts(spark, expected) == expected


def test_unused_fields_are_pruned_when_parsing_simple_lines(spark, tmp_path, capsys):
    write_log_file(tmp_path / "a.json", [log()])
    read_logs(spark, str(tmp_path)).filter("env = 'prod'").select("service").explain()
    plan = capsys.readouterr().out
    assert [name for name in LOG_FIELDS if f'"{name}":' in plan] == ["service", "env"]
    assert plan.count("from_json") == 1


def test_reads_non_blank_json_lines_from_directory_file_or_glob(spark, tmp_path):
    write_log_file(tmp_path / "a.json", [log(service="a"), "", " \t", "{broken"])
    write_log_file(tmp_path / "b.json", [log(service="b")] * 2)
    write_log_file(tmp_path / "b.json.tmp", [log(service="leftover")])
    all_rows = [("a",), ("b",), ("b",), (None,)]
    assert read_logs(spark, str(tmp_path)).schema == LOG_SCHEMA
    assert collect_sorted_tuples(read_logs(spark, str(tmp_path)), "service") == all_rows
    assert (
        collect_sorted_tuples(read_logs(spark, f"{tmp_path}/*.json"), "service")
        == all_rows
    )
    assert collect_sorted_tuples(read_logs(spark, f"{tmp_path}/b.json"), "service") == [
        ("b",),
        ("b",),
    ]


def test_empty_directory_has_no_records_and_missing_directory_raises(spark, tmp_path):
    assert read_logs(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError, match="no log files"):
        read_logs(spark, str(tmp_path / "missing"))


def test_infers_schema_when_schema_is_none(spark, tmp_path):
    write_log_file(
        tmp_path / "a.json", ['{"service": "shop", "statusCode": 200, "retries": 1.5}']
    )
    inferred_df = read_logs(spark, str(tmp_path), schema=None)
    assert inferred_df.dtypes == [
        ("retries", "double"),
        ("service", "string"),
        ("statusCode", "bigint"),
    ]


def test_inferred_and_declared_schemas_return_records_for_same_lines(spark, tmp_path):
    lines = [
        '{"service": "a", "ok": true}',
        '{"ok": false, "tags": [1, 2], "a.b": {"c": 0.5}}',
        *NON_OBJECT_LINES[:9],
    ]
    write_log_file(tmp_path / "a.json", lines)
    inferred_df = read_logs(spark, str(tmp_path), schema=None)
    assert collect_sorted_tuples(inferred_df, "service") == collect_sorted_tuples(
        read_logs(spark, str(tmp_path)), "service"
    )
    assert records(
        inferred_df.filter("ok is not null").select("ok", "tags", "`a.b`"), "ok"
    ) == [
        {"ok": False, "tags": [1, 2], "a.b": {"c": 0.5}},
        {"ok": True, "tags": None, "a.b": None},
    ]


def test_discover_schema_finds_common_type_for_each_field(spark, tmp_path):
    lines = [
        '{"whole": 1, "number": 1, "statusCode": 200, "none": null, "Env": true, "twice": "a", "twice": 2}',
        '{"whole": -2, "number": 2.0, "statusCode": "200", "object": {"a": 1, "a": 2}, "list": []}',
        '{"cut": "off',
    ]
    write_log_file(tmp_path / "a.json", lines)
    result = discover_schema(spark, str(tmp_path))
    assert result.records == 3
    assert collect_sorted_tuples(
        result.rows, "field", "data_type", "filled", "declared"
    ) == [
        ("Env", "boolean", 1, False),
        ("list", "array", 1, False),
        ("none", "string", 0, False),
        ("number", "double", 2, False),
        ("object", "struct", 1, False),
        ("statusCode", "string", 2, True),
        ("twice", "long", 1, False),
        ("whole", "long", 2, False),
    ]


def test_write_logs_overwrites_and_round_trips_losslessly(spark, tmp_path):
    edge_cases = [
        log(message='two\nlines\r\t"倉庫" 📦\x00', responseTime=0.1 + 0.2),
        log(message="", service=None),
    ]
    logs_df = make_raw_df(spark, edge_cases).select(*LOG_FIELDS)
    write_logs(logs_df.limit(1), str(tmp_path))
    write_logs(logs_df, str(tmp_path))
    assert records(read_logs(spark, str(tmp_path)), "message") == records(
        logs_df, "message"
    )
    assert_same_rows(spark.read.schema(LOG_SCHEMA).json(str(tmp_path)), logs_df)
