"""Session settings and the shared folders a run writes to.

Stored outputs, staging tables, exports and stream checkpoints all live under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage visible to every
executor. The library never picks a machine-local folder itself.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job expects. Zone-free timestamps are compared without a session zone,
# but UTC keeps any zoned display stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when none is set.

    The configured root is used rather than the per-application subfolder Spark creates
    for RDD checkpoints, so that stored tables keep their location across runs.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for stored outputs")
    return d.rstrip("/")


def store_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for the stored outputs of jobs over the input folder ``data_dir``.

    Outputs of different input folders never share a location.
    """
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:16]
    root = f"{checkpoint_dir(spark)}/carepanel/{key}"
    return "/".join([root, *parts]) if parts else root
