"""Analytics for service request logs on Apache Spark.

This module exposes the core API: reading, cleaning, metrics, anomaly detection and exports.
"""

import sys

from pyspark import cloudpickle

from logweir.operators.anomalies import RollingRule, is_anomaly, is_spike, score_logs
from logweir.operators.cleaning import clean_logs
from logweir.operators.metrics import service_metrics, worst_first
from logweir.operators.status import label_status
from logweir.schema import LOG_SCHEMA
from logweir.sources.json_lines import read_logs, write_logs
from logweir.sources.parquet import read_partitioned, write_parquet, write_partitioned

__version__ = "0.1.0"

__all__ = [
    "LOG_SCHEMA",
    "RollingRule",
    "clean_logs",
    "is_anomaly",
    "is_spike",
    "label_status",
    "read_logs",
    "read_partitioned",
    "score_logs",
    "service_metrics",
    "worst_first",
    "write_logs",
    "write_parquet",
    "write_partitioned",
]

# Serialise the NumPy kernels by value with their tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
