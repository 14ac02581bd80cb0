"""Shared storage of intermediate tables and binary files.

Everything lands in fresh folders below the one that the session names in
``spark.checkpoint.dir``, which all executors and the driver can reach, so results
outlive any executor.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.sources.sinks import new_location, shared_workspace


#: Names that Hadoop has for a store, and the one known outside it.
SAME_STORE = {"s3a": "s3", "s3n": "s3"}


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A folder name in shared storage that no earlier run used. A path without a scheme is
    completed the way Spark reads it, so that files written beside Spark land there too."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_location(shared_workspace(spark), label))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str, mapped: bool = False) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it. With ``mapped``, local
    files are mapped into memory when read."""
    scheme, colon, place = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(use_mmap=mapped), path
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=mapped), f"/{place.lstrip('/')}"
    return fs.FileSystem.from_uri(f"{SAME_STORE.get(scheme, scheme)}:{place}")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keyed(df: DataFrame) -> DataFrame:
    """Each row as one value, ``row``, with two hashes that tell rows apart that share an id or
    have none: ``row_key``, which few different rows share among billions, and ``row_check``,
    which they do not share as well. Nulls do not enter a hash, so their places do."""
    values = [*df.columns, *(F.col(c).isNull() for c in df.columns)]
    return df.select(F.struct(*df.columns).alias("row"), F.xxhash64(*values).alias("row_key"), F.xxhash64(F.lit(1), *values).alias("row_check"))


def one_task_each(files: DataFrame) -> DataFrame:
    """Spread rows that each name a file evenly over as many tasks."""
    return files.repartition(max(1, files.count()))
