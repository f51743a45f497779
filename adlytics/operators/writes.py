"""Writing tables: full rebuilds and date-partitioned facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def balanced(df: DataFrame, partition_by: str) -> DataFrame:
    """Group rows of one table partition into few files without skewing a task.

    The rebalance hint shuffles on the partition column and lets adaptive
    execution merge small partitions and split a day holding a large share of
    the rows, so a partitioned write neither scatters each day over every task's
    files nor sends a hot day to a single task.
    """
    return df.hint("rebalance", partition_by)


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                metrics: Mapping[str, Column] | None = None, grouped: bool = False) -> dict[str, int]:
    """Replace the table at ``path`` with ``df`` (a full refresh).

    A partitioned table is rewritten as a whole: partitions that the new content
    lacks are removed too.  ``grouped`` rows are ``balanced`` already.  Returns the aggregates ``metrics`` of the written rows; they are
    taken in the tasks that write, so rows of repeated tasks count once.
    """
    if partition_by and not grouped:
        df = balanced(df, partition_by)
    observation = Observation()
    if metrics:
        df = df.observe(observation, *(value.alias(name) for name, value in metrics.items()))
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return observation.get if metrics else {}


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a written table, or ``None`` when nothing has been written there yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def write_and_read(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a table and return the stored table, with the same columns.

    The known schema is used to read it, so a table without rows works too.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears under its name only once it is complete."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hpath(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    partial = hpath(f"{path}.partial")
    stream = fs.create(partial, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    fs.rename(partial, hpath(path))


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(row[0] for row in spark.read.text(path).collect())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path``, sorted; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which does not exist yet."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hpath(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath(target).getParent())
    if not fs.rename(hpath(source), hpath(target)):
        raise OSError(f"could not move {source} to {target}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging areas only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` that have a partition folder under ``path`` (a file listing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return set()
    prefix = f"{column}="
    out = set()
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.add(name[len(prefix):])
    return out
