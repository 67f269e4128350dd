"""Numeric helpers: number parsing, ratios, log odds, hashing and logarithmic binning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_NUMBER = r"-?+(?:0|[1-9]\d*)(?:\.\d+)?+(?:[eE][+-]?+\d+)?+"

_MAX_PROBABILITY = 1 - 1e-9


def parse_double(text: Column) -> Column:
    """Parse a string that is exactly one JSON number as a double; null for any other string or on overflow."""
    value = text.try_cast("double")
    return F.when(text.rlike(rf"\A{JSON_NUMBER}\z") & (F.abs(value) < math.inf), value)


def parse_long(text: Column) -> Column:
    """Like :func:`parse_double`, but return a long: ``200.0`` and ``2e2`` give 200, and non-integers give null."""
    as_double = parse_double(text)
    as_decimal = text.try_cast("decimal(38, 18)")
    # Range-check the double first: casting an extreme exponent to decimal can take minutes.
    as_long = F.when(
        F.abs(as_double).between(1, 2.0**63),
        F.when(as_decimal % 1 == 0, as_decimal.try_cast("long")),
    )
    return F.when(text.rlike(r"\A-?0(?:\.0+)?(?:[eE][+-]?\d+)?\z"), 0).otherwise(
        as_long
    )


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(F.col(numerator) * 100.0, denominator)


def round_two_decimals(value: Column) -> Column:
    """Round half up to 2 decimals. Rounding to 9 first removes float error, so ties don't depend on summation order."""
    return F.round(F.round(value, 9), 2)


def logit(chance: Column) -> Column:
    """Convert a probability to log odds, clipping it so that the result is finite even for 0 and 1."""
    clipped = F.least(
        F.greatest(chance, F.lit(1 - _MAX_PROBABILITY)), F.lit(_MAX_PROBABILITY)
    )
    return F.log(clipped / (1 - clipped))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability (the sigmoid function)."""
    return 1 / (1 + F.exp(-log_odds))


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Hash the columns uniformly into ``[0, num_buckets)``. Unlike a random value, it is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def fingerprint(*columns: Column) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, also depends on which columns are null."""
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))


def log_bin(value: Column, resolution: int) -> Column:
    """Return a log-scale bin index that is non-decreasing in ``value``; ``resolution`` bins span a factor of e."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)
