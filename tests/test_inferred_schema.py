"""Tests for ingesting log files with schema inference. All lines, including malformed ones, are synthetic."""

import json
import re
from collections import Counter

import pytest

from logweir.jobs.ingest import ingest_with_inferred_schema
from logweir.operators.conforming import conform_to_schema
from logweir.plans.files import ingest_inferred_logs
from logweir.schema import LOG_FIELDS
from logweir.sources.json_schema import MAX_NESTING_DEPTH
from tests.support.json_oracle import read_record_lines, strict_object
from tests.support.logs import log, write_log_file
from tests.support.results import list_data_files, records, collect_sorted_tuples


@pytest.fixture
def stored(spark, tmp_path):
    """Return a helper that ingests lines and reads the Parquet output as a downstream job would."""

    def ingest_and_read(*lines, partitions=2):
        write_log_file(tmp_path / "logs/a.json", lines)
        assert ingest_with_inferred_schema(
            spark, f"{tmp_path}/logs", f"{tmp_path}/store", partitions
        ).records == len(lines)
        return spark.read.parquet(f"{tmp_path}/store")

    return ingest_and_read


def test_infers_common_type_for_each_field(stored):
    stored_df = stored(
        '{"responseTime": 1.50, "n": 1, "x": 1, "ok": true, "user": {"id": 7, "tags": ["a"]}, "never": null}',
        '{"responseTime": "12ms", "n": "early", "n": 2, "x": 0.5, "user": {"id": "u8"}, "big": 18446744073709551615}',
        '{"n": "of a broken line", "unseen": 1} junk',
    )
    assert dict(stored_df.dtypes) == {
        "big": "decimal(38,0)",
        "n": "bigint",
        "never": "string",
        "ok": "boolean",
        "responseTime": "string",
        "user": "struct<id:string,tags:array<string>>",
        "x": "double",
        "corrupt_record": "string",
    }
    assert collect_sorted_tuples(stored_df, "responseTime", "n") == [
        ("1.50", 1),
        ("12ms", 2),
        (None, None),
    ]


def test_rerun_overwrites_output_with_requested_file_count(stored, tmp_path):
    stored('{"old": 1}')
    stored_df = stored(*[log()] * 12, partitions=3)
    assert stored_df.count() == 12 and "old" not in stored_df.columns
    assert len(list_data_files(tmp_path / "store")) == 3


def test_supports_arbitrary_field_names_and_nested_types(stored):
    extras = {
        "Service": "other",
        "": 1,
        "a.b": 2,
        "x`OBJECT<y": [[1], []],
        "corrupt_record": "mine",
        "line_text": "mine too",
        "größe": {"_corrupt_record": 5, "select": {}, "array": [{"k": True}]},
        "empty": {},
        "none": [],
        "headers": {"Host": "a", "host": "b"},
    }
    (row,) = records(
        conform_to_schema(
            stored(json.dumps({"service": "shop", "gone": None} | extras))
        )
    )
    assert (row["service"], row["corrupt_record"]) == ("shop", None)
    assert row["extra_fields"] == ",".join(sorted(extras))
    assert json.loads(row["extras"]) == extras


def test_field_names_are_case_sensitive_across_lines(stored):
    conformed_df = conform_to_schema(stored('{"host": "a"}', '{"Host": "b"}', "[]"))
    assert collect_sorted_tuples(
        conformed_df, "host", "extra_fields", "extras", "corrupt_record"
    ) == [
        ("a", "", "{}", None),
        (None, "Host", '{"Host":"b"}', None),
        (None, None, None, "[]"),
    ]


def test_handles_deep_nesting_and_unpaired_surrogate_escapes(stored):
    too_deep, at_max_depth = (
        "[" * depth + "1" + "]" * depth for depth in (600, MAX_NESTING_DEPTH)
    )
    stored_df = stored(
        f'{{"n": 1, "deep": {too_deep}, "typed": {at_max_depth}, "text": "{"[" * 50}"}}',
        r'{"n": 2, "\ud800": 1, "b": {"\uDC00": 1, "c": 2}, "📦": 3, "\\ud800": 4}',
    )
    assert dict(stored_df.dtypes)["typed"].count("array") == MAX_NESTING_DEPTH
    actual = [
        (row["deep"], row["📦"], row["\\ud800"])
        for row in stored_df.orderBy("n").collect()
    ]
    assert actual == [(too_deep, None, None), (None, 3, 4)]


def test_casts_only_valid_json_numbers(stored):
    cases = {
        '"200"': (200.0, 200),
        "2e2": (200.0, 200),
        '"200.0"': (200.0, 200),
        "0.0": (0.0, 0),
        "200.5": (200.5, None),
        "9007199254740993": (9007199254740992.0, 9007199254740993),
        "9223372036854775808": (2.0**63, None),
        '"1e-999999999"': (0.0, None),
        **dict.fromkeys(
            ["1e999", '" 200"', '"+1"', '"007"', '"NaN"', '"1d"', '""', "true", "[1]"],
            (None, None),
        ),
    }
    lines = [
        f'{{"message": {json.dumps(value)}, "responseTime": {value}, "statusCode": {value}}}'
        for value in cases
    ]
    actual = collect_sorted_tuples(
        conform_to_schema(stored(*lines)), "message", "responseTime", "statusCode"
    )
    assert {
        value: (response_time, status) for value, response_time, status in actual
    } == cases


def expected_row(line: str) -> dict:
    fields = strict_object(line)
    if fields is None:
        return dict.fromkeys([*LOG_FIELDS, "extra_fields", "extras"]) | {
            "corrupt_record": line
        }
    non_null = {
        name: value for name, value in sorted(fields.items()) if value is not None
    }
    strings = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in non_null.items()
    }
    numbers = {
        name: float(text)
        for name, text in strings.items()
        if re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?", text)
    }
    status = numbers.get("statusCode", 0.5)
    extras = {name: value for name, value in non_null.items() if name not in LOG_FIELDS}
    return {name: strings.get(name) for name in LOG_FIELDS} | {
        "responseTime": numbers.get("responseTime"),
        "statusCode": int(status) if status.is_integer() else None,
        "extra_fields": ",".join(extras),
        "extras": json.dumps(extras),
        "corrupt_record": None,
    }


def without_kinds(value):
    """Normalize a JSON value so that it compares equal whether or not it was serialized to a string."""
    if isinstance(value, str):
        try:
            return without_kinds(json.loads(value))
        except ValueError:
            return value
    if isinstance(value, dict):
        return frozenset(
            (name, without_kinds(child))
            for name, child in value.items()
            if child is not None
        )
    return tuple(map(without_kinds, value)) if isinstance(value, list) else value


def test_query_matches_line_by_line_reference_parser(spark, tables):
    def to_multiset(rows):
        return Counter(
            tuple((row | {"extras": without_kinds(row["extras"])}).items())
            for row in rows
        )

    actual = to_multiset(records(ingest_inferred_logs(spark, tables)))
    expected = to_multiset(map(expected_row, read_record_lines(tables).values()))
    assert (actual - expected, expected - actual) == ({}, {})
