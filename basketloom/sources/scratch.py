"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results that are read more than once are written here as Parquet. This truncates
lineage, tolerates executor loss, and gives the planner accurate size statistics.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketloom.sources import files

_run_folders: dict[tuple[str, str], str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if re.fullmatch(r"local(\[.*\])?", context.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up when the Spark application ends."""
    root = shared_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        _run_folders[run_key] = files.make_temporary_folder(spark, root)
    return posixpath.join(_run_folders[run_key], unique_name(prefix))


def unique_name(prefix: str) -> str:
    """Generate a unique name that is valid for both a directory and a catalog table."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back; fails if ``path`` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str = "table") -> DataFrame:
    """Eagerly write a DataFrame to scratch space and read it back."""
    return write_and_read(df, scratch_path(df.sparkSession, prefix))
