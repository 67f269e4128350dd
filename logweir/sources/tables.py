"""Log warehouse tables, each stored in the data directory as a Parquet file or dataset named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from logweir.schema import COLLECTED_SCHEMA

TABLE_SCHEMAS = {
    "raw_logs": COLLECTED_SCHEMA,
    "incoming_logs": COLLECTED_SCHEMA,
    "log_lines": "line_id bigint, file_name string, line_text string",
    "status_lookup": "statusCode bigint, statusLabel string",
    "dashboard_picks": "pick_id bigint, service string, env string",
    "incidents": "incident_id bigint, service string, started_at timestamp, ended_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
