"""Ingestion jobs for JSON Lines log files: raw loading, cleaning, quarantine and repair."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.operators.cleaning import REJECTION_REASONS, clean_logs, rejection_reason
from logweir.operators.quality import infer_field_types
from logweir.operators.repair import REPAIR_TYPES, repair_lines
from logweir.schema import ALLOWED_ENVS, LOG_FIELDS, LOG_SCHEMA
from logweir.session import (
    estimate_size_in_bytes,
    materialize_with_metrics,
    observed,
    settings,
    staged,
)
from logweir.sources.json_lines import read_lines, read_logs
from logweir.sources.json_records import parse_lines, parse_objects
from logweir.sources.json_schema import parse_with_inferred_schema
from logweir.sources.parquet import read_partitioned, write_folders, write_parquet

logger = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 8

_PARTITION_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Loaded:
    """A job's output DataFrame and the number of log records it represents."""

    rows: DataFrame
    records: int


@dataclass(frozen=True)
class Screened:
    """The outputs written by :func:`quarantine` or :func:`repair`, and the line count for each outcome."""

    accepted: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def load(
    spark: SparkSession,
    input_path: str,
    partitions: int | None = None,
    schema: StructType | None = LOG_SCHEMA,
) -> Loaded:
    """Read log files and repartition them evenly. ``partitions`` defaults to :func:`estimate_partitions`.

    With ``schema=None`` the schema is inferred from the files instead of using the declared one.
    """
    lines_df = read_lines(spark, input_path)
    logs_df = read_logs(spark, input_path, schema)
    # Each line yields exactly one record, so count the lines to avoid parsing.
    result = Loaded(
        logs_df.repartition(partitions or estimate_partitions(lines_df)),
        lines_df.count(),
    )
    logger.info(
        "Read %d records of %s", result.records, result.rows.schema.simpleString()
    )
    return result


def ingest_with_inferred_schema(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    partitions: int | None = None,
) -> Loaded:
    """Write log files to Parquet with an inferred schema that covers every field, overwriting existing output.

    Preserves data that the declared schema would drop: mixed-type fields become strings, so ``12ms`` is kept among
    numbers, and lines that are not JSON objects go to ``corrupt_record``. The files are read twice, to infer the schema
    and to load the records, which are repartitioned by ``partitions`` as in :func:`load`.
    """
    lines_df = read_lines(spark, input_path)
    repartitioned_df = parse_with_inferred_schema(lines_df).repartition(
        partitions or estimate_partitions(lines_df)
    )
    observed_df, observation = observed(repartitioned_df, records=F.count("*"))
    result = Loaded(write_parquet(observed_df, output_path), observation.get["records"])
    logger.info(
        "Stored %d records of %s", result.records, result.rows.schema.simpleString()
    )
    return result


def estimate_partitions(lines_df: DataFrame) -> int:
    """Return the largest of ``DEFAULT_PARTITIONS``, the default parallelism, and one partition per 128 MB of input."""
    partitions_by_size = math.ceil(estimate_size_in_bytes(lines_df) / _PARTITION_BYTES)
    return max(
        DEFAULT_PARTITIONS,
        lines_df.sparkSession.sparkContext.defaultParallelism,
        partitions_by_size,
    )


def discover_schema(spark: SparkSession, input_path: str) -> Loaded:
    """Infer all fields and types present in log files, to detect drift from the declared schema."""
    lines_df = read_lines(spark, input_path)
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": True}):
        fields_df, metrics = materialize_with_metrics(
            infer_field_types(parse_objects(lines_df)),
            fields=F.count("*"),
            declared=F.count_if("declared"),
        )
    result = Loaded(fields_df, lines_df.count())
    logger.info(
        "Read %d records with %d fields, %d declared",
        result.records,
        metrics["fields"],
        metrics["declared"],
    )
    return result


def clean(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    allowed_envs: Sequence[str] = ALLOWED_ENVS,
) -> Loaded:
    """Read and clean log files. If ``output_path`` is given, write and count the records in a single pass."""
    clean_df = clean_logs(read_logs(spark, input_path), allowed_envs)
    if output_path is None:
        result = Loaded(clean_df, clean_df.count())
    else:
        observed_df, observation = observed(clean_df, records=F.count("*"))
        result = Loaded(
            write_parquet(observed_df, output_path), observation.get["records"]
        )
    logger.info("Kept %d clean records", result.records)
    return result


def quarantine(lines_df: DataFrame, output_path: str) -> Screened:
    """Sort lines into the folders ``verdict=accepted`` and ``verdict=quarantined`` of ``output_path``.

    The first gets the records that cleaning would keep, the second every other line with its ``reason``.
    Columns beside ``line_text``, such as a line's id and file, go to both. One pass parses, counts and writes.
    """
    reason = F.col("reason")
    is_valid = F.isnull("reason")
    metadata_cols = [name for name in lines_df.columns if name != "line_text"]
    validated_df, observation = observed(
        parse_lines(lines_df)
        .withColumn("reason", rejection_reason())
        .withColumn("line_text", F.when(~is_valid, F.col("line_text")))
        .withColumn("verdict", F.when(is_valid, "accepted").otherwise("quarantined"))
        .drop("is_object"),
        accepted=F.count_if(is_valid),
        **{name: F.count_if(reason == name) for name in REJECTION_REASONS},
    )
    write_folders(validated_df, output_path, ["verdict"], rebalance=False)
    logger.info("Screened lines: %s", observation.get)
    output_df = read_partitioned(
        lines_df.sparkSession, output_path, ["verdict"], validated_df.schema
    )
    return Screened(
        accepted=output_df.filter(F.col("verdict") == "accepted").select(
            *metadata_cols, *LOG_FIELDS
        ),
        rejected=output_df.filter(F.col("verdict") == "quarantined").select(
            *lines_df.columns, reason
        ),
        counts=observation.get,
    )


def repair(lines_df: DataFrame, output_path: str) -> Screened:
    """Repair rejected lines, overwriting ``output_path/recovered`` and ``output_path/quarantine``.

    Repaired records are written to ``recovered`` without cleaning, and unrepairable lines to ``quarantine``
    unchanged. Lines that already pass cleaning go to neither. Counts are reported per repair type, plus ``unusable``.
    """
    is_unrepairable = F.isnull("repair")
    observed_df, observation = observed(
        repair_lines(lines_df),
        **{name: F.count_if(F.col("repair") == name) for name in REPAIR_TYPES},
        unusable=F.count_if(is_unrepairable),
    )
    with staged(observed_df) as staged_df:
        recovered_df = write_parquet(
            staged_df.filter(~is_unrepairable).drop("line_text"),
            f"{output_path}/recovered",
        )
        quarantined_df = write_parquet(
            staged_df.filter(is_unrepairable).select(*lines_df.columns),
            f"{output_path}/quarantine",
        )
    logger.info("Repaired lines: %s", observation.get)
    return Screened(recovered_df, quarantined_df, observation.get)
