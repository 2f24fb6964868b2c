"""Writers of the reports and of working tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, order_by: tuple[str, ...] = (), compression: str = "none") -> None:
    """Write delimited text with a header, replacing earlier output at ``path``.

    ``order_by`` gives one sorted file. It is for reports whose size is bounded by
    the calendar (the waterfall and the cohort table); large relations keep one
    part file per task so the write stays parallel. Null is written as nothing,
    empty text as ``""``, and times keep their microseconds. ``compression`` is a
    codec such as ``gzip``, which the readers tell from the file names.
    """
    out = df.repartition(1).sortWithinPartitions(*order_by) if order_by else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("compression", compression)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def work_dir(spark: SparkSession) -> str:
    """Shared working folder of the cluster, from ``spark.checkpoint.dir``.

    Working tables and default outputs live there, never in a machine-local
    temporary folder, so they survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_revspan_work")
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the working folder for one run's tables."""
    return os.path.join(work_dir(spark), "revspan", f"{name}-{uuid.uuid4().hex[:12]}")


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job writes its report: ``out_dir`` if given, else a fresh working folder."""
    return os.path.join(out_dir, name) if out_dir else fresh_dir(spark, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a working folder this process created in the same run."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
