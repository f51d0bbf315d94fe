"""File-backed sinks: stored tables, quarantine tables and versioned tables.

Nothing here deletes or overwrites existing files.  A table that is rebuilt
gets a new version folder ``<root>/v=<n>`` and readers take the newest
finished one; a one-off output goes to a folder that must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to the table at ``path`` (created on first write)."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return a fresh read of it (cuts lineage).

    Fails if ``path`` already exists, so existing data is never replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def split_valid(df: DataFrame, path: str, flag: str = "valid") -> tuple[str, str]:
    """Append validated rows once, partitioned by ``flag``.

    Returns (stored table path, quarantine path): the ``flag=true`` partition
    holds the rows to store, ``flag=false`` the quarantined ones with their
    reason.  One pass over the input writes both.
    """
    df.write.mode("append").partitionBy(flag).parquet(path)
    return f"{path}/{flag}=true", f"{path}/{flag}=false"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, root: str, key: str = "v") -> list[int]:
    """Numbers of the folders ``root/<key>=<n>``, by default those of versions, ascending (finished or not)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        number = name.removeprefix(f"{key}=")
        if st.isDirectory() and number != name and number.lstrip("-").isdigit():
            out.append(int(number))
    return sorted(out)


def finished_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Versions whose ``marker`` file exists (written when the version's write committed)."""
    return [v for v in versions(spark, root) if exists(spark, f"{root}/v={v}/{marker}")]


def next_version(spark: SparkSession, root: str) -> str:
    """Path of a new version folder, never one used by an earlier (even failed) attempt."""
    known = versions(spark, root)
    return f"{root}/v={(known[-1] + 1) if known else 1}"


def write_version(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as the newest version of the table at ``root`` and return it."""
    path = next_version(spark, root)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version of the table at ``root``."""
    done = finished_versions(spark, root)
    if not done:
        raise FileNotFoundError(f"no finished version under {root}")
    return spark.read.parquet(f"{root}/v={done[-1]}")
