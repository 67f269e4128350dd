"""Resumable, exactly-once ingestion of log files.

Run N writes ``store/run=N`` and then ``ledger/run=N``; it is complete once the ledger partition has a ``_SUCCESS``
marker. If a run fails before that, the next one reuses its run number, finds the same files still pending, and
overwrites any partial output.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.cleaning import clean_logs
from logweir.schema import LOG_FIELDS
from logweir.session import create_local_df
from logweir.sources import filesystem
from logweir.sources.json_lines import list_log_files, read_lines_with_file_name
from logweir.sources.json_records import parse_lines
from logweir.sources.parquet import read_parquet, write_parquet

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = "file_name string, records bigint, loaded bigint, dropped bigint, first_time timestamp, last_time timestamp"


@dataclass(frozen=True)
class Run:
    """A run number and a mapping from the run's file names to their entries in the input directory listing."""

    number: int
    files: dict[str, str]


class ResumableIngest:
    """Cleans and loads the ``*.json`` files in ``input_path`` into ``output_path``, tracking them in a ledger.

    A backlog of more than ``files_per_run`` files is split across sequential runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        files_per_run: int = 10_000,
    ):
        self.spark = spark
        self.files_per_run = files_per_run
        self.input_path = input_path
        self.store_path = f"{output_path}/store"
        self.ledger_path = f"{output_path}/ledger"

    def run(self) -> int:
        """Load all files not yet in the ledger and return the number of files loaded."""
        files_loaded = 0
        while (run := self.next_run()).files:
            self.finish(run, self.load(run))
            files_loaded += len(run.files)
            if len(run.files) < self.files_per_run:
                break
        logger.info("Loaded %d new files", files_loaded)
        return files_loaded

    def ledger(self) -> DataFrame:
        """Return the total, loaded and dropped record counts and the time range of each ingested file."""
        if not (num_finished := self._finished_runs()):
            return create_local_df(self.spark, [], LEDGER_SCHEMA)
        ledger_df = self.spark.read.schema(f"{LEDGER_SCHEMA}, run int").parquet(
            self.ledger_path
        )
        return ledger_df.filter(F.col("run") < num_finished).drop("run")

    def records(self) -> DataFrame:
        """Return the cleaned records from completed runs, each with its ``file_name``."""
        return (
            read_parquet(self.spark, self.store_path)
            .filter(F.col("run") < self._finished_runs())
            .drop("run")
        )

    def next_run(self) -> Run:
        """Plan the next run. Only that run's file names are collected to the driver."""
        pending_df = list_log_files(self.spark, self.input_path).join(
            self.ledger(), "file_name", "left_anti"
        )
        return Run(
            self._finished_runs(),
            dict(pending_df.orderBy("file_name").take(self.files_per_run)),
        )

    def load(self, run: Run) -> DataFrame:
        """Write the run's cleaned records and return them as stored. This is the first step of a run."""
        cleaned_df = clean_logs(
            parse_lines(self._lines(run)).select("file_name", *LOG_FIELDS)
        )
        return write_parquet(cleaned_df, f"{self.store_path}/run={run.number}")

    def finish(self, run: Run, stored_df: DataFrame) -> None:
        """Record the run's files in the ledger, including those with no records. This is the second step of a run."""
        lines_df = self._lines(run).select("file_name", F.lit(True).alias("is_record"))
        ledger_df = (
            self._named(run.files)
            .unionByName(lines_df, allowMissingColumns=True)
            .unionByName(
                stored_df.select("file_name", "timestamp"), allowMissingColumns=True
            )
            .groupBy("file_name")
            .agg(
                F.count("is_record").alias("records"),
                F.count("timestamp").alias("loaded"),
                (F.count("is_record") - F.count("timestamp")).alias("dropped"),
                F.min("timestamp").alias("first_time"),
                F.max("timestamp").alias("last_time"),
            )
        )
        writer = ledger_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.ledger_path}/run={run.number}")

    def _finished_runs(self) -> int:
        return filesystem.count_matches(
            self.spark, f"{self.ledger_path}/run=*/_SUCCESS"
        )

    def _lines(self, run: Run) -> DataFrame:
        return read_lines_with_file_name(
            self.spark, self.input_path, run.files.values()
        )

    def _named(self, files: dict[str, str]) -> DataFrame:
        return create_local_df(
            self.spark, [(name,) for name in files], "file_name string"
        )
