"""Log record schemas and expected field values."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The record a service logs for each request. Nothing is validated at the source, so every field is nullable.
LOG_SCHEMA = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("service", StringType()),
        StructField("level", StringType()),
        StructField("message", StringType()),
        StructField("responseTime", DoubleType()),
        StructField("statusCode", IntegerType()),
        StructField("host", StringType()),
        StructField("env", StringType()),
    ]
)
LOG_FIELDS = tuple(LOG_SCHEMA.names)

# The collector adds an ID and an arrival timestamp to each record; archives omit the arrival timestamp.
ARCHIVE_SCHEMA = StructType([StructField("log_id", LongType()), *LOG_SCHEMA])
COLLECTED_SCHEMA = StructType(
    [*ARCHIVE_SCHEMA, StructField("received_at", TimestampType())]
)

# Used with schema inference: the column for lines that are not JSON objects, and the metadata key that stores
# the original field name of every other column.
CORRUPT_RECORD = "corrupt_record"
LOGGED_NAME = "logged_name"

# A slice is one service in one environment: the grain of metrics, baselines and export partitions.
SLICE_KEYS = ("service", "env")

# Default environment allow-list for cleaning, and the fallback value for all other environments.
ALLOWED_ENVS = ("prod", "dev")
UNKNOWN_ENV = "unknown"

# Values that services are expected to log.
EXPECTED_LEVELS = ("INFO", "WARN", "ERROR")
EXPECTED_ENVS = ("prod", "staging", "dev")

# Default HTTP status code labels, used when no lookup table is supplied.
STATUS_LABELS = {
    200: "ok",
    400: "bad_request",
    401: "auth_error",
    403: "forbidden",
    404: "not_found",
    500: "server_error",
}


def project_log_schema(*field_names: str) -> StructType:
    """Project the log schema onto ``field_names``, so a reader parses only the fields a job needs."""
    return StructType([LOG_SCHEMA[name] for name in field_names])
