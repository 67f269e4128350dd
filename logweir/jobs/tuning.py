"""Benchmarks for partitioning, storage levels, join strategies and salting on real logs.

:func:`run_tuning` reads the logs once and runs them through every step. :func:`benchmark_strategies` times each
alternative independently, starting from the source files.
"""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs.ingest import DEFAULT_PARTITIONS, estimate_partitions
from logweir.operators.layout import cached
from logweir.operators.salting import aggregate_with_salt
from logweir.operators.status import build_default_lookup, label_status
from logweir.schema import project_log_schema
from logweir.session import materialize
from logweir.sources.json_lines import read_lines, read_logs

logger = logging.getLogger(__name__)

STORAGE_LEVELS = {
    "MEMORY_ONLY": StorageLevel.MEMORY_ONLY,
    "MEMORY_AND_DISK": StorageLevel.MEMORY_AND_DISK,
    "DISK_ONLY": StorageLevel.DISK_ONLY,
}
JOINS = ("plain", "broadcast")

_FIELDS = project_log_schema(
    "service", "env", "responseTime", "statusCode", "level", "timestamp"
)


@dataclass(frozen=True)
class TuningReport:
    """Per-service ``logs`` and ``labelled_logs`` counts, the total record count, and elapsed seconds per step."""

    services: DataFrame
    records: int
    seconds: dict[str, float]


class BenchmarkResult(NamedTuple):
    """Record count and elapsed seconds for one strategy."""

    counted: int
    seconds: float


def run_tuning(
    spark: SparkSession,
    input_path: str,
    lookup: DataFrame | None = None,
    partitions: int | None = None,
    salt_buckets: int = 8,
    levels: Sequence[str] = ("MEMORY_AND_DISK",),
    joins: Sequence[str] = ("broadcast",),
) -> TuningReport:
    """Benchmark the given partition count, storage levels, join strategies and salt bucket count on real logs.

    Records are parsed and cached once per storage level in ``levels``; the last cache serves the remaining steps.
    They are then repartitioned to ``partitions``, coalesced to half as many, and labelled using each strategy in
    ``joins``. The job fails if any of these steps changes the record count.
    """
    if (
        not levels
        or not set(levels) <= STORAGE_LEVELS.keys()
        or not set(joins) <= set(JOINS)
    ):
        raise ValueError(
            f"Choose at least one level of {list(STORAGE_LEVELS)}, and joins of {list(JOINS)}."
        )
    partitions = partitions or estimate_partitions(read_lines(spark, input_path))
    logs_df = read_logs(spark, input_path, _FIELDS)
    timings: dict[str, float] = {}
    counts: dict[str, int] = {}

    @contextmanager
    def timed(step: str) -> Iterator[None]:
        start = time.perf_counter()
        yield
        timings[step] = time.perf_counter() - start

    def run_timed_count(step: str, df: DataFrame) -> None:
        with timed(step):
            counts[step] = df.count()

    with ExitStack() as cache_stack:
        for level in levels:
            cache_stack.close()
            # A DataFrame stays bound to its cache, so each storage level needs a new DataFrame.
            cached_df = cache_stack.enter_context(
                cached(logs_df.select("*"), STORAGE_LEVELS[level])
            )
            run_timed_count(f"read into {level}", cached_df)
            run_timed_count(f"held in {level}", cached_df)
        repartitioned_df = cached_df.repartition(partitions)
        run_timed_count("spread", repartitioned_df)
        run_timed_count("narrowed", repartitioned_df.coalesce(max(1, partitions // 2)))
        for join in joins:
            run_timed_count(
                f"{join} join",
                label_status(cached_df, lookup, "left", broadcast=join == "broadcast"),
            )
        if len(set(counts.values())) > 1:
            raise RuntimeError(f"The steps disagree on the number of records: {counts}")
        with timed("salted count"):
            agg_exprs = [
                F.count("*").alias("logs"),
                F.count("statusLabel").alias("labelled_logs"),
            ]
            labelled_df = label_status(cached_df, lookup, "left")
            service_counts_df = materialize(
                aggregate_with_salt(labelled_df, ["service"], agg_exprs, salt_buckets)
            )
    logger.info("Tuning steps on %d records took %s", counts["spread"], timings)
    return TuningReport(service_counts_df, counts["spread"], timings)


def benchmark_strategies(
    spark: SparkSession,
    input_path: str,
    lookup: DataFrame | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    salt_buckets: int = 8,
) -> dict[str, BenchmarkResult]:
    """Time nine ways of counting log records independently. The job fails if counts that should match differ.

    * ``spread`` repartitions to ``partitions``; ``narrowed`` also coalesces to half as many, with no second shuffle.
    * ``memory_first`` populates an in-memory cache and ``memory_second`` reads it. Partitions that do not fit are
      parsed again, which adds to the time. ``memory_disk_first`` and ``memory_disk_second`` spill to disk instead.
    * ``lookup_plain`` and ``lookup_copied`` count records whose status is in the lookup, using a sort-merge join and
      a broadcast join respectively. The lookup is broadcast only if its measured size is small enough.
    * ``salted`` splits each service into ``salt_buckets`` buckets and sums the partial counts.

    All benchmarks except the two ``*_second`` counts start from the source files.
    """
    lookup = build_default_lookup(spark) if lookup is None else lookup
    logs_df = read_logs(spark, input_path, _FIELDS)
    results: dict[str, BenchmarkResult] = {}

    def run_benchmark(name: str, count_fn: Callable[[], int]) -> None:
        start = time.perf_counter()
        results[name] = BenchmarkResult(count_fn(), time.perf_counter() - start)

    run_benchmark("spread", logs_df.repartition(partitions).count)
    # Repartition first; otherwise coalesce would also reduce the parallelism of reading and parsing the files.
    run_benchmark(
        "narrowed",
        logs_df.repartition(partitions).coalesce(max(1, partitions // 2)).count,
    )
    for name, level in (
        ("memory", StorageLevel.MEMORY_ONLY),
        ("memory_disk", StorageLevel.MEMORY_AND_DISK),
    ):
        with cached(logs_df.select("*"), level) as cached_df:
            run_benchmark(f"{name}_first", cached_df.count)
            run_benchmark(f"{name}_second", cached_df.count)
    # Without the merge hint, Spark would auto-broadcast a small lookup in both benchmarks.
    run_benchmark(
        "lookup_plain",
        label_status(logs_df, lookup.hint("merge"), broadcast=False).count,
    )
    run_benchmark("lookup_copied", label_status(logs_df, lookup).count)
    service_counts_df = aggregate_with_salt(
        logs_df, ["service"], [F.count("*").alias("logs")], salt_buckets
    )
    run_benchmark(
        "salted", lambda: service_counts_df.agg(F.sum("logs")).first()[0] or 0
    )

    for name, result in results.items():
        if (
            result.counted
            != results[
                "lookup_plain" if name.startswith("lookup") else "spread"
            ].counted
        ):
            raise RuntimeError(
                f"The trials disagree on the number of records: {results}"
            )
    logger.info("Tuning trials: %s", results)
    return results
