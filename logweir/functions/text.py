"""Column expressions for log message text. Each runs in time linear in the text length."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN_WITH_DIGIT = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
_REQUEST_LINE = r"\A(GET|HEAD|POST|PUT|PATCH|DELETE|OPTIONS) (/[^ \t\r\n?]*+)"
_ID_SEGMENT = r"(?<=/)(?!v[0-9]++(?:/|\z))[^/0-9]*+[0-9][^/]*+"


def mask_numbers(text: Column, mask: str = "#") -> Column:
    """Mask each ASCII alphanumeric token that contains a digit, such as counts, versions and hexadecimal ids."""
    return F.regexp_replace(text, _RUN_WITH_DIGIT, mask)


def message_template(message: Column) -> Column:
    """Return the message's first line with numbers masked, so that a stack trace does not affect the template."""
    return mask_numbers(F.substring_index(message, "\n", 1))


def trace_frames(message: Column) -> Column:
    """Extract the distinct stack frames (lines after the first) in order, unindented and with numbers masked."""
    stack_trace = F.get(F.split(message, "\n", 2), 1)
    return F.array_distinct(
        F.regexp_extract_all(
            mask_numbers(stack_trace), F.lit(r"[^ \t\r\n][^\r\n]*+"), 0
        )
    )


def distinct_words(text: Column) -> Column:
    """Split text on spaces, tabs and line breaks and return the distinct tokens, keeping punctuation."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[^ \t\r\n]++"), 0))


def contains_phrase(text: Column, phrase: str) -> Column:
    """Return whether the text contains the phrase. Matching is case-insensitive for ASCII letters only."""
    return text.rlike(f"(?i){re.escape(phrase)}")


def http_method(message: Column) -> Column:
    """Extract the HTTP method from a message that starts like ``GET /v2/orders/17``; empty for any other message."""
    return F.regexp_extract(message, _REQUEST_LINE, 1)


def http_route(message: Column) -> Column:
    """Extract the request path, replacing segments that contain a digit with ``{id}``, except API versions."""
    return F.regexp_replace(
        F.regexp_extract(message, _REQUEST_LINE, 2), _ID_SEGMENT, "{id}"
    )
