"""Session settings and per-run context shared by the jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

UTC = dt.timezone.utc


def use_utc(spark: SparkSession) -> None:
    """Jobs run in UTC so that dates derived from instants never depend on the host."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting (a developer machine or a test) gets a fresh temporary folder,
    which is then registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(root)
    return root


def share_library(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from where the caller did.

    On a cluster the library is installed or sent along; the path then finds nothing.
    """
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if here not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([here, *filter(None, paths)])


def new_run_id() -> str:
    """Sortable, unique id of one job run: UTC time, then a random suffix."""
    return dt.datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run's output tables."""
    return f"{shared_root(spark)}/{name}-{new_run_id()}"


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one job run.

    ``ingest_time`` stamps every row the run lands or merges; a caller can fix it
    so that a re-run writes byte-identical rows.
    """

    ingest_time: dt.datetime = field(default_factory=lambda: dt.datetime.now(UTC))
    run_id: str = field(default_factory=new_run_id)
