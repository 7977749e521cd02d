"""Session helpers: where jobs write their intermediate and final tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage.  Only a local
    session without the setting gets a fresh private folder, so that ad hoc
    local runs work out of the box.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage"
            )
        base = tempfile.mkdtemp(prefix="broadsheet-")
        spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/broadsheet/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Cuts the lineage of long plans so that a lost executor recomputes from
    the written table rather than from the raw input.
    """
    path = output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """The tables one run of a job stores in the shared folder while it works.

    ``drop`` deletes tables that this object wrote, once nothing reads them
    any more; what the returned result still reads stays.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.path = output_dir(spark, job)
        self.stored: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet, cutting its lineage, and read it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.stored[id(table)] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete stored tables that are no longer needed."""
        context = self.spark.sparkContext
        for table in tables:
            path = context._jvm.org.apache.hadoop.fs.Path(self.stored.pop(id(table)))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def replace_output(spark: SparkSession, name: str, write: Callable[[str], None]) -> str:
    """Write output ``name`` anew and put it in place of the earlier one; returns its lasting path.

    ``write`` fills a new folder beside the old output.  Only when it has
    finished do the two change places, so a failed run leaves the old output
    whole.  The earlier output is kept under ``replaced``, for its owner to
    remove.
    """
    base, run = f"{shared_dir(spark)}/broadsheet/exports", uuid.uuid4().hex
    target, staged, old = f"{base}/{name}", f"{base}/unfinished/{run}/{name}", f"{base}/replaced/{run}/{name}"
    write(staged)
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    files = path(base).getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(path(target)):
        files.mkdirs(path(old).getParent())
        if not files.rename(path(target), path(old)):
            raise OSError(f"cannot move {target} aside")
    if not files.rename(path(staged), path(target)):
        raise OSError(f"cannot move the new output to {target}")
    return target


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one archive table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when a scan yields too few partitions.

    A single large row group is read by one task; text work on it would then
    run on one core.  Scans that already have enough partitions are left as
    they are, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
