"""Test the recovery of rejected lines. All lines are synthetic and deliberately corrupted."""

import json
import re
from datetime import UTC, datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st

from logweir.jobs.ingest import repair
from logweir.operators.repair import longest_object
from logweir.plans.files import quarantine_bad_lines, repair_rejected_lines
from logweir.session import create_local_df
from tests.support.json_oracle import strict_object
from tests.support.logs import timestamp_at
from tests.support.results import collect_sorted_tuples

JSON_STRINGS = st.text('a,"\\{}: ', max_size=4)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.floats() | JSON_STRINGS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_STRINGS, children, max_size=3),
    max_leaves=6,
)


def brute_force_repair_json(line: str) -> str | None:
    candidates = (line[:i] + "}" for i in reversed(range(len(line))) if line[i] == ",")
    return next(filter(strict_object, candidates), None)


@given(
    st.dictionaries(JSON_STRINGS, JSON_VALUES, min_size=2, max_size=5),
    st.integers(0, 80),
    st.integers(0, 80),
    JSON_STRINGS,
)
def test_single_pass_json_repair_matches_brute_force(
    fields, offset, num_deleted, inserted_text
):
    original = json.dumps(fields)
    line = original[:offset] + inserted_text + original[offset + num_deleted :]
    assert longest_object(line) == brute_force_repair_json(line)


def test_every_rejected_line_is_recovered_or_quarantined_unchanged(
    spark, unusual_session, tmp_path
):
    recoverable = [
        '{"timestamp": "2024-02-27T00:00:01", "service": "", "tags": [1, {"a": 2}], "statusCode": 500, "env": "p, q',
        '{"timestamp": "27.02.2024 00:00:02", "service": "a", "statusCode": "500"}',
        '{"timestamp": 1708992003500, "service": "a", "service": "b", "statusCode": 50',
        '{"timestamp": "2024-02-27 01:00:04+01:00", "service": 7, "responseTime": NaN, "statusCode": 200, "a": 1}',
    ]
    unusable = [
        '{"timestamp": "30.02.2024 00:00:00", "service": "a"}',
        '{"timestamp": "27.02.2024 24:00:00", "service": "a"}',
        '{"timestamp": "27.02.2024 00:00:00\\n", "service": "a"}',
        '{"timestamp": "1708992003", "service": "a"}',
        '{"timestamp": "1708992003500"}',
        '{"timestamp": "2024-02-27T00:00:01", "service": "a"',
        "no, not JSON",
    ]
    lines = [
        *recoverable,
        *unusable,
        '{"timestamp": "2024-02-27T00:00:01", "service": "fine"}',
    ]
    lines_df = create_local_df(
        spark, enumerate(lines), "line_id long, line_text string"
    )
    repair(lines_df.limit(2), str(tmp_path))
    assert repair(lines_df, str(tmp_path)).counts == {
        "closed": 2,
        "retimed": 1,
        "both": 1,
        "unusable": 7,
    }
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/recovered"),
        "timestamp",
        "repair",
        "service",
        "statusCode",
    ) == [
        (timestamp_at(1), "closed", "", 500),
        (timestamp_at(2), "retimed", "a", None),
        (timestamp_at(3.5), "both", "b", None),
        (timestamp_at(4), "closed", "7", None),
    ]
    quarantined = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "line_id", "line_text"
    )
    assert quarantined == list(enumerate(unusable, len(recoverable)))


def reference_repair_timestamp(text: str) -> tuple[datetime, bool] | None:
    try:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?", text
        ):
            parsed = datetime.fromisoformat(text)
            return parsed.replace(tzinfo=parsed.tzinfo or UTC), False
        if re.fullmatch(r"\d{13}", text):
            return (
                datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=int(text)),
                True,
            )
        return datetime.strptime(text, "%d.%m.%Y %H:%M:%S").replace(tzinfo=UTC), True
    except ValueError:
        return None


def test_repair_query_matches_line_by_line_reference(spark, sample_tables):
    expected = []
    for line_id, line in collect_sorted_tuples(
        quarantine_bad_lines(spark, sample_tables), "line_id", "line_text"
    ):
        is_malformed = strict_object(line) is None
        fields = strict_object(
            (brute_force_repair_json(line) or "{}") if is_malformed else line
        )
        parsed_time = reference_repair_timestamp(str(fields.get("timestamp")))
        if parsed_time and fields.get("service") is not None:
            repair_type = (
                ("both" if parsed_time[1] else "closed") if is_malformed else "retimed"
            )
            expected.append(
                (
                    line_id,
                    repair_type,
                    parsed_time[0],
                    fields["service"],
                    fields.get("message"),
                    fields.get("host"),
                )
            )
    result_df = repair_rejected_lines(spark, sample_tables)
    assert (
        expected
        and collect_sorted_tuples(
            result_df, "line_id", "repair", "timestamp", "service", "message", "host"
        )
        == expected
    )
