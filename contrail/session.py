"""Where jobs keep intermediate tables: the shared folder the session names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write staged tables and stream checkpoints under it, so every
    executor can read them back after a task or executor is lost.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local["):
        # One machine runs everything, so a folder of its own is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor shares "
            "(for example an object-store or HDFS path)"
        )
    return configured.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    return f"{shared_dir(spark)}/contrail/{name}-{uuid.uuid4().hex[:12]}"


def ship_code(*modules) -> None:
    """Send this package's code to Python workers with the task instead of by import.

    Executors then need no installed copy of the package: functions and classes
    from these modules (default: the whole package) are pickled by value.
    """
    import importlib

    from pyspark import cloudpickle

    for module in modules or (importlib.import_module("contrail"),):
        cloudpickle.register_pickle_by_value(module)
