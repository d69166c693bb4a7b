"""Where jobs keep the tables and models they write.

Stored versions must live on storage every executor can reach. On a cluster
that is the folder named by ``spark.checkpoint.dir``, which a job reads from
the session. A session that names none cannot run jobs that store something.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails if the session names none."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach, before the session starts")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/reelrank/{name}-{uuid.uuid4().hex[:12]}"


def stream_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of the stream job ``name`` over one data folder, where a stopped job finds its progress."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/reelrank/{name}-{key}"


def store_root(spark: SparkSession, data_dir: str) -> str:
    """The lasting store of the jobs run over one data folder.

    Runs over the same data folder share it, so a restarted job finds the
    tables and models an earlier run stored.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/reelrank/store-{key}"
