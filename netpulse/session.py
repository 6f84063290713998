"""Where jobs keep their state: checkpoints and the tables of a run.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).  Only
when neither is set, as in a local session, a fresh temporary folder is taken
and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared state folder of this session.

    Only a local session without a configured folder gets a temporary one;
    on a cluster a machine-local folder would be lost with its executor, so
    ``spark.checkpoint.dir`` must be set there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="netpulse-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` (tables and checkpoints)."""
    return f"{scratch_root(spark)}/netpulse-runs/{name}-{uuid.uuid4().hex[:12]}"
