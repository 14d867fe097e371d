"""Where jobs keep what they write: stored tables, extracts and checkpoints.

Every stored table lives under the shared folder that the cluster names in
``spark.checkpoint.dir``. A local session without that setting (tests, a
laptop) gets a fresh private folder; a cluster session without it is refused,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONF_KEY = "spark.checkpoint.dir"
_stored: dict[tuple, str] = {}


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints of this session."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{_CONF_KEY} is not set: stored tables need a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="custodia-")
        spark.conf.set(_CONF_KEY, root)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that belongs to one run of one job and to nothing else."""
    return f"{shared_root(spark)}/custodia/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, job: str = "lineage") -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared folder.

    Used by iterative jobs so that each round starts from stored data rather
    than from an ever-growing plan; a lost executor then only repeats the
    current round. The table is read back, so later plans see file sizes and
    statistics instead of an opaque RDD.
    """
    return write_table(df, new_run_dir(df.sparkSession, job))


def stored_once(source: DataFrame, job: str, build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build`` makes of the files behind ``source``, stored at the first call and read back at later ones.

    A session builds it again as soon as a file is added, removed or changed.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")
    files = source.select(file.cast("decimal(20,0)").alias("file")).distinct().agg(F.count("file"), F.sum("file")).first()
    spark = source.sparkSession
    key = (spark.sparkContext.applicationId, job, *files)
    if key not in _stored:
        path = new_run_dir(spark, job)
        write_table(build(), path)
        _stored[key] = path
    return spark.read.parquet(_stored[key])


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write a table as Parquet and return it read back from storage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
