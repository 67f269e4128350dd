"""Test the physical plan properties that determine how the main queries scale."""

import re

import pytest
from pyspark.sql import functions as F

from logweir.operators import messages
from logweir.operators.chunking import CHUNK, CHUNK_ROWS_SETTING
from logweir.plans import anomalies, health, inputs, metrics
from logweir.session import settings


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(query) -> str:
        with settings(
            spark, {CHUNK_ROWS_SETTING: 5000, "spark.sql.maxMetadataStringLength": 1000}
        ):
            query(spark, sample_tables).explain()
        return capsys.readouterr().out

    return explain


def test_metrics_prune_columns_and_partially_aggregate_before_single_shuffle(plan_of):
    plan = plan_of(metrics.service_totals)
    assert "ReadSchema: struct<service:string,level:string,responseTime:double>" in plan
    assert "partial_sum" in plan
    assert plan.count("Exchange") == 1


def test_detectors_share_single_shuffle_by_chunk_and_use_no_python_udfs(plan_of):
    plan = plan_of(anomalies.enriched_clean_logs)
    (exchange,) = re.findall(r"Exchange .*", plan)
    assert CHUNK in exchange and "service" not in exchange
    assert plan.count("- Window ") == plan.count("- Sort ") == 1
    assert "Python" not in plan and "message" not in plan


def test_timestamps_are_parsed_once_and_chunk_boundaries_are_literals(plan_of):
    plan = plan_of(anomalies.latency_spikes)
    assert plan.count("RLIKE") == 1
    assert "from_json" not in plan


def test_status_labelling_uses_broadcast_join_without_shuffle(plan_of, unusual_session):
    plan = plan_of(metrics.label_status_codes)
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_env_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(env,prod)" in plan_of(health.error_budget_burn)


def test_search_does_not_shuffle_message_column(
    spark, sample_tables, capsys, monkeypatch
):
    # Skip the intermediate checkpoint so that the window appears in the result's plan.
    monkeypatch.setattr(messages, "as_lookup", F.broadcast)
    with settings(spark, {CHUNK_ROWS_SETTING: 5000}):
        messages.search_with_context(
            inputs.load_clean_logs(spark, sample_tables), "timed out"
        ).explain("formatted")
    (exchange_input,) = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert "hit" in exchange_input and "message" not in exchange_input
