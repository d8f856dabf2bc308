"""Where jobs put the tables they write for themselves.

Jobs that write a log, a CSV export or a stream checkpoint take a fresh
folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``). Only when a local session has none does the
package create one; a cluster session without it is an error, because a
machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs write their logs, checkpoints and exports under it"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forkcast-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of a job."""
    return f"{shared_dir(spark)}/forkcast-{name}-{uuid.uuid4().hex[:12]}"
