"""Session settings and shared storage locations.

Every job in this library reads and writes UTC time, and parses JSON payloads
into Spark's VARIANT type with "last key wins" for repeated keys.  Those are
runtime SQL settings, so they can be applied to a session someone else built.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Runtime SQL settings every job relies on.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A JSON object that repeats a key keeps the last occurrence, as most
    # JSON readers do, instead of failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Rows go to Python in batches of 10,000. Long texts would make such a batch
    # large, once in the JVM and once in Python, so it also ends at this size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "candlewick", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions) and
    pass memory and file-split settings in ``extra``.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written intermediate tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only a single-JVM ``local`` session
    without one gets a fresh temporary folder (every task runs on this one
    machine); any other session must name a folder that every node and a
    restarted driver can reach.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlewick-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every node can reach."
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/candlewick/{job}/{uuid.uuid4().hex}"
