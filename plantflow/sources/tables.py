"""Readers for the fleet's stored tables and helpers for where jobs keep state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Names of the input tables a fleet folder holds, one parquet dataset each.
TABLES = (
    "plants",
    "sheet_cells",
    "instrument_readings",
    "weather_archive",
    "weather_live",
    "column_map",
    "variable_roles",
    "discharge_limits",
    "period_defs",
    "scenario_requests",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def workspace(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints the jobs write.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when the session has
    none (a local test run) does it make a fresh temporary folder and register
    it as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="plantflow-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the workspace, for inputs that several later steps read."""
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the workspace for one run of job ``name``."""
    return f"{workspace(spark)}/plantflow/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Plain file-system path of a ``file:`` URI, for local file helpers."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
