"""Parse log lines with Python's ``json`` module as a test oracle for the library's readers."""

import json

import pyarrow.parquet as pq


def strict_object(line: str) -> dict | None:
    """Parse the line as a single complete JSON object, or return None. NaN and Infinity are invalid JSON."""
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_record_lines(data_dir: str) -> dict[int, str]:
    """Return the non-blank lines of a warehouse's ``*.json`` files, keyed by line ID."""
    lines = pq.read_table(f"{data_dir}/log_lines.parquet").to_pylist()
    record_lines = (
        line
        for line in lines
        if line["file_name"].endswith(".json") and line["line_text"].strip(" \t")
    )
    return {line["line_id"]: line["line_text"] for line in record_lines}
