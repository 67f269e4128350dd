"""Root cause analysis for cascading faults.

Tickets show which services were affected at about the same time, but their timestamps are imprecise, so
failure onsets are detected from the logs. Within a fault, each service blames the one that failed just
before it. These edges are aggregated over all faults, and blame is propagated along them until it is
absorbed by the services that tend to fail first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import MINUTE, SECOND, elapsed, add_duration, time_bucket
from logweir.functions.fields import is_error, log_counts
from logweir.operators.incidents import is_before_incident_end, join_incidents
from logweir.operators.sessions import build_spans, with_session_start
from logweir.session import materialize, materialize_with_metrics

# Assumed error rate of a failing service, as a fraction of the way from its baseline rate to 1.
_FAILING_STEP = 0.5


def rank_root_causes(
    clean_df: DataFrame, incidents_df: DataFrame, max_gap: int = 30 * MINUTE
) -> DataFrame:
    """Rank the services involved in cascading faults by descending blame.

    Failures that start at most ``max_gap`` apart belong to one fault. ``blame_share`` sums to 1; ``faults``
    counts the cascading faults that affected the service and ``failed_first`` those in which it failed first;
    ``mean_delay_seconds`` is the average time from the start of a fault to the service's failure.
    """
    chains_df = materialize(
        build_fault_chains(detect_failure_onsets(clean_df, incidents_df), max_gap)
    )
    service_stats_df = chains_df.groupBy("service").agg(
        F.count("*").alias("faults"),
        F.count_if(F.col("blamed").isNull()).alias("failed_first"),
        F.avg(elapsed("fault", "onset") / SECOND).alias("mean_delay_seconds"),
    )
    # A global ranking needs a single partition, which is safe with only one row per service.
    global_window = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(
        global_window.orderBy(F.round("blame", 9).desc(), "service")
    )
    blame_df = service_stats_df.join(propagate_blame(chains_df), "service")
    return blame_df.select(
        rank.alias("position"),
        "service",
        (F.col("blame") / F.sum("blame").over(global_window)).alias("blame_share"),
        *service_stats_df.columns[1:],
    )


def detect_failure_onsets(
    clean_df: DataFrame,
    incidents_df: DataFrame,
    margin: int = 30 * MINUTE,
    min_evidence: float = 2.0,
) -> DataFrame:
    """Return the ``service`` and failure onset ``timestamp`` of each ticket that the logs confirm.

    The search runs from ``margin`` before the reported start to at most ``2 * margin`` after it. The onset is
    the first error in the minute that maximises the log-likelihood ratio (failing versus baseline) of the logs
    from that minute on. Tickets whose ratio stays below ``min_evidence`` are dropped as false alarms.
    """
    start = add_duration("started_at", -margin)
    end = F.least("ended_at", add_duration("started_at", 2 * margin))
    valid_incidents_df = incidents_df.filter(
        is_before_incident_end(F.col("started_at"))
    )
    search_ranges_df = valid_incidents_df.withColumns(
        {"started_at": start, "ended_at": end}
    )
    baseline_df = clean_df.groupBy("service").agg(
        ((F.count_if(is_error()) + 1) / (F.count("*") + 2)).alias("usual")
    )
    failing_rate = F.col("usual") + _FAILING_STEP * (1 - F.col("usual"))
    non_errors = F.col("logs") - F.col("errors")
    log_ratio = F.col("errors") * F.log(
        failing_rate / F.col("usual")
    ) + non_errors * F.log(F.lit(1 - _FAILING_STEP))
    return (
        join_incidents(clean_df, search_ranges_df)
        .groupBy(
            "incident_id", "service", time_bucket("timestamp", MINUTE).alias("minute")
        )
        .agg(
            *log_counts(),
            F.min(F.when(is_error(), F.col("timestamp"))).alias("first_error"),
        )
        .join(baseline_df, "service")
        .withColumn(
            "evidence",
            F.sum(log_ratio).over(
                Window.partitionBy("incident_id").orderBy(F.desc("minute"))
            ),
        )
        .filter(F.col("evidence") >= min_evidence)
        .groupBy("incident_id", "service")
        .agg(
            F.max(F.struct("evidence", "first_error"))["first_error"].alias("timestamp")
        )
    )


def build_fault_chains(onsets_df: DataFrame, max_gap: int) -> DataFrame:
    """Return each service's ``onset`` per multi-service ``fault``, with the previous service to fail as ``blamed``."""
    onsets_df = materialize(
        onsets_df.withColumns(
            {"fleet": F.lit(0), "slot": time_bucket("timestamp", max_gap)}
        )
    )
    faults_df = with_session_start(
        build_spans(onsets_df, ["fleet", "slot"], max_gap), ["fleet"], max_gap
    )
    by_fault = Window.partitionBy("fault")
    return (
        onsets_df.join(faults_df, "slot")
        .groupBy(F.col("session_start").alias("fault"), "service")
        .agg(F.min("timestamp").alias("onset"))
        .withColumns(
            {
                "blamed": F.lag("service").over(by_fault.orderBy("onset", "service")),
                "hit": F.count("*").over(by_fault),
            }
        )
        .filter(F.col("hit") > 1)
        .drop("hit")
    )


def propagate_blame(chains_df: DataFrame) -> DataFrame:
    """Propagate one unit of ``blame`` per failure until convergence and return each service's total.

    This is an absorbing Markov chain: a service forwards incoming blame proportionally to the services it blamed,
    and absorbs a fraction equal to the share of its faults in which it failed first. Every fault has a first
    service, so unabsorbed blame decays to zero. Iteration stops when it is too small to change the total. That
    takes hundreds of hops, so each iteration self-joins the transition table to double the hops it covers.
    """
    edges_df = chains_df.groupBy("service", "blamed").count()
    failures_df = chains_df.groupBy("service").agg(F.count("*").alias("failures"))
    transitions_df = edges_df.join(failures_df, "service").select(
        "service",
        F.coalesce("blamed", "service").alias("holder"),
        F.col("blamed").isNull().alias("rests"),
        (F.col("count") / F.col("failures")).alias("share"),
    )
    while True:
        transitions_df, metrics = materialize_with_metrics(
            transitions_df, moving=F.sum(F.when(~F.col("rests"), F.col("share")))
        )
        if 1 + (metrics["moving"] or 0) == 1:
            break
        transitions_df = _double_propagation_hops(transitions_df)
    absorbed_df = (
        transitions_df.filter("rests")
        .join(failures_df, "service")
        .select("holder", F.col("share") * F.col("failures"))
    )
    blame_df = absorbed_df.union(failures_df.select("service", F.lit(0.0))).toDF(
        "service", "blame"
    )
    return blame_df.groupBy("service").agg(F.sum("blame").alias("blame"))


def _double_propagation_hops(df: DataFrame) -> DataFrame:
    """Self-join the transition table to forward each unabsorbed ``share`` along its holder's transitions."""
    next_hop_df = df.toDF("holder", "next_holder", "next_rests", "next_share")
    forwarded_df = df.filter(~F.col("rests")).join(next_hop_df, "holder")
    forwarded_df = forwarded_df.select(
        "service", "next_holder", "next_rests", F.col("share") * F.col("next_share")
    )
    return (
        df.filter("rests")
        .union(forwarded_df)
        .groupBy("service", "holder", "rests")
        .agg(F.sum("share").alias("share"))
    )
