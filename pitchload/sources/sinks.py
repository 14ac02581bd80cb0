"""Writing tables: new tables, idempotent replacement and player-partitioned layouts.

Every write goes to a fresh location. Replacing a table writes the new version next
to the old one and then points the catalog name at it, so a reader never sees a
half-written table, a job may read the table it replaces, and nothing written
earlier is deleted by this library.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchload.operators.numbering import numbered
from pitchload.sources.folders import local_path, write_local_folders


class TableExistsError(RuntimeError):
    """A table meant to be created once already exists."""


def shared_workspace(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints, where jobs keep their tables.

    On a cluster this must be set (``spark.checkpoint.dir`` or ``setCheckpointDir``);
    only a local session without one gets a fresh temporary folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    context = spark.sparkContext
    base = context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running table jobs")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="pitchload-"))
        base = context.getCheckpointDir()
    return base.rstrip("/")


def new_location(base: str, label: str) -> str:
    """A location under ``base`` that no earlier run used."""
    return f"{base.rstrip('/')}/{label}/v-{uuid.uuid4().hex[:12]}"


# Rows that one task of a partitioned write sorts and stores.
ROWS_PER_TASK = 2_000_000
# Folders that one task of a partitioned write fills: where they hold few rows, opening their
# files takes nearly all the time.
FOLDERS_PER_TASK = 100
# Tasks that list the folders of a table. Spark's default is one a folder, up to 10,000, each
# of which takes longer to start than to list its folder.
LISTING_TASKS = 100
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Text that stands for NULL in comma-separated files this library writes.
CSV_NULL = "\\N"


def read_csv_source(spark: SparkSession, path: str, schema: T.StructType, null_value: str = CSV_NULL,
                    multi_line: bool = False) -> DataFrame:
    """Read comma-separated files with a header row and declared column types.

    Values keep their spaces; ``null_value`` marks NULL, so an empty field stays an
    empty string. Only with ``multi_line`` may quoted fields span lines; each file is then
    read by a single task instead of being split.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", null_value)
            .option("emptyValue", "")
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write comma-separated files with a header; spaces are kept, NULL is written as
    ``CSV_NULL`` and an empty string as a quoted empty field. ``single_file`` is for
    small, fixed-size tables only."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  max_records_per_file: int | None = None) -> None:
    """Write Parquet to a new location (fails if it exists)."""
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_folders(df: DataFrame, target: str, by: str, max_records_per_file: int | None = None) -> None:
    """Write Parquet to a new location with one folder per ``by`` value. Rows of a value must be
    next to each other within each partition.

    On a local disk without its native library Hadoop starts a process for every folder and file
    to set its permissions, which takes longer than writing a small file. There the tasks write
    the folders themselves.
    """
    folder = local_path(df.sparkSession, target)
    if folder is None:
        write_parquet(df, target, [by], max_records_per_file)
    else:
        write_local_folders(df, folder, by, max_records_per_file)


@contextmanager
def listing_many_folders(spark: SparkSession) -> Iterator[None]:
    """Within this, folders of partitioned tables are listed by ``LISTING_TASKS`` tasks."""
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, min(int(before), LISTING_TASKS))
    try:
        yield
    finally:
        spark.conf.set(_LISTING, before)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written copy back with its declared schema and column order (partition
    columns keep their declared type instead of an inferred int)."""
    with listing_many_folders(spark):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def create_table_as(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Store ``df`` as a new table at ``location``; raise TableExistsError if the name is taken.

    The catalog entry is made only after the data is written, so a failed write
    leaves no table behind.
    """
    if spark.catalog.tableExists(name):
        raise TableExistsError(f"table {name} already exists")
    df.write.mode("errorifexists").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def _define_table(spark: SparkSession, name: str, location: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    if partition_by:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'")
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def publish_table(spark: SparkSession, name: str, location: str, schema: T.StructType,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Point catalog table ``name`` at ``location``, replacing an earlier entry. Partition
    columns come last in the table.

    The new entry is complete under a name of its own before the two change places, and the
    earlier one comes back if that fails. Dropping it leaves its files alone. If the catalog
    owns them, it stays under the name ``<name>_before_<version>`` instead.
    """
    version = uuid.uuid4().hex[:12]
    staged, before = f"{name}_new_{version}", f"{name}_before_{version}"
    _define_table(spark, staged, location, schema, partition_by)
    replaced = spark.catalog.tableExists(name)
    if replaced:
        owned = spark.catalog.getTable(name).tableType == "MANAGED"
        spark.sql(f"ALTER TABLE {name} RENAME TO {before}")
    try:
        spark.sql(f"ALTER TABLE {staged} RENAME TO {name}")
    except Exception:
        if replaced:
            spark.sql(f"ALTER TABLE {before} RENAME TO {name}")
        raise
    if replaced and not owned:
        spark.sql(f"DROP TABLE {before}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str, base: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` under ``name``, replacing whatever the name held: reruns give the same
    table, not more rows. The new version goes to a fresh folder under ``base``."""
    location = new_location(base, name)
    write_parquet(df, location, partition_by)
    return publish_table(spark, name, location, df.schema, partition_by)


def cluster_by_time(df: DataFrame, by: str, time_col: str, partitions: int | None = None) -> DataFrame:
    """Range-partition on (``by``, ``time_col``) and sort within each partition.

    Each task then holds a contiguous time range of a few players, so every file it
    writes into a player's folder covers a time range that no other file of that
    player overlaps. A player holding a large share of the rows is split across
    several tasks by time instead of landing in one.
    """
    ordered = [F.col(by).asc_nulls_first(), F.col(time_col).asc_nulls_first()]
    spread = df.repartitionByRange(partitions, *ordered) if partitions else df.repartitionByRange(*ordered)
    return spread.sortWithinPartitions(*ordered, ties(df))


def ties(df: DataFrame) -> Column:
    """Orders rows of the same time, so that a task that runs again cuts its rows into the same files."""
    return F.xxhash64(*df.columns)


def write_tasks(df: DataFrame, by: str, rows_per_task: int) -> int:
    """Tasks for a write with one folder per ``by`` value: enough for its rows and its folders."""
    rows, folders = df.agg(F.count("*"), F.approx_count_distinct(by)).first()
    return max(1, -(-rows // rows_per_task), -(-folders // FOLDERS_PER_TASK))


def write_partitioned(df: DataFrame, target: str, by: str, time_col: str,
                      max_records_per_file: int | None = None, partitions: int | None = None) -> None:
    """Write one folder per ``by`` value with rows clustered by ``time_col``. Unless told
    otherwise, a count sizes the write to about ``ROWS_PER_TASK`` rows or ``FOLDERS_PER_TASK``
    folders a task, whichever is less."""
    partitions = partitions or write_tasks(df, by, ROWS_PER_TASK)
    write_folders(cluster_by_time(df, by, time_col, partitions), target, by, max_records_per_file)


def compact_files(df: DataFrame, target: str, by: str, time_col: str, rows_per_file: int) -> None:
    """Rewrite a table into the fewest files of at most ``rows_per_file`` rows for each ``by``
    value, every row kept: one file where the rows fit, slices of time where they don't.

    Rows are counted for each value. Only those of values that need several files are numbered
    by time, which stores them once more beside ``target``.
    """
    sizes = df.groupBy(F.col(by).alias("value")).agg(F.count("*").alias("rows")).filter(F.col("rows") > rows_per_file)
    rows = df.withColumn("slice", F.lit(0).cast("long"))
    if not sizes.isEmpty():
        large = df[by].eqNullSafe(sizes["value"])
        counted = numbered(df.join(sizes, large, "left_semi"), by, [time_col], f"{target}-by-time")
        files = F.ceil(F.col("rows_in_group") / rows_per_file)
        cut = counted.withColumn("slice", F.floor(F.col("row_in_group") * files / F.col("rows_in_group")))
        rows = df.join(sizes, large, "left_anti").withColumn("slice", F.lit(0).cast("long")).unionByName(cut.select(*df.columns, "slice"))
    tasks = write_tasks(df, by, max(ROWS_PER_TASK, rows_per_file))
    whole = rows.repartition(tasks, by, "slice").sortWithinPartitions(by, "slice", time_col, ties(df)).drop("slice")
    write_folders(whole, target, by, rows_per_file)
