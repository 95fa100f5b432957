"""Where jobs keep their tables and stream progress.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint directory), never a
machine-local temporary folder, so written tables and stream checkpoints
survive the loss of any executor or of the driver host.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    On a cluster it must be set. Only a session in local mode with nothing
    set gets a fresh folder of its own, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("No shared folder: set spark.checkpoint.dir to a folder every "
                               "executor can reach (or call SparkContext.setCheckpointDir).")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripaudit-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def work_dir(spark: SparkSession, data_root: str, *parts: str) -> str:
    """Output folder of jobs over ``data_root``, keyed by the input location.

    Different inputs never share outputs or stream checkpoints; rerunning a
    job over the same input finds (and replaces) its earlier outputs.
    """
    tag = hashlib.sha1(data_root.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), f"tripaudit-{tag}", *parts])
