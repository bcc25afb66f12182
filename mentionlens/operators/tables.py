"""Maintained Parquet tables: partition-scoped merges and versioned atomic swaps.

Plain Parquet has no in-place update, so tables are maintained in two ways:

* ``merge_partitions``: rows are grouped in partitions (for example by day); a
  merge rewrites only the partitions its updates touch, keeping the old rows of
  those partitions that the update does not replace.  Partitions are replaced
  with dynamic partition overwrite, so other partitions are never rewritten.
* ``write_version`` / ``read_current``: a table is written whole into a new
  version folder and a small pointer file is then replaced by a rename, so a
  reader sees either the old or the new version, never a half-written one.

Merged rows are checkpointed before the write, because a write may not read
the files it replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionlens.session import shared_root

POINTER = "_CURRENT"
#: Versions of a table that stay when this process writes new ones, so that readers can finish.
KEPT_VERSIONS = 3
_written: dict[str, list[str]] = {}


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its own form."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def merge_partitions(spark: SparkSession, path: str, updates: DataFrame, partition_col: str,
                     replace_cols: Sequence[str], schema: T.StructType) -> None:
    """Merge ``updates`` into the table at ``path``.

    Within the partitions the updates touch, old rows whose ``replace_cols`` values
    occur in the updates are dropped and the updates added; all other rows stay.
    """
    shared_root(spark)
    if path_exists(spark, path):
        # Saved first: the updates may be costly to make, and the merge reads them three times.
        updates = updates.checkpoint(eager=True)
        old = spark.read.schema(schema).parquet(path)
        touched = updates.select(partition_col).distinct()
        kept = (old.join(touched, partition_col, "left_semi")
                .join(updates.select(*replace_cols).distinct(), list(replace_cols), "left_anti"))
        merged = kept.unionByName(updates.select(*schema.fieldNames())).checkpoint(eager=True)
    else:
        merged = updates.select(*schema.fieldNames())
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def write_version(spark: SparkSession, root: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version under ``root`` and point readers at it atomically.

    A run that stopped before it moved the pointer leaves a version nobody reads; its
    number is passed over.  Of the versions that this process wrote, only the last
    ``KEPT_VERSIONS`` stay; those of other processes are never removed.
    """
    current = current_version(spark, root)
    version = 0 if current is None else current + 1
    while path_exists(spark, f"{root.rstrip('/')}/v={version}"):
        version += 1
    target = f"{root.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    fs, _ = file_system(spark, root)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_pointer-{version}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(str(version).encode()))
    out.close()
    pointer = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{POINTER}")
    # Rename over the old pointer: readers see the old or the new version, never a mix.
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        pointer.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    context.rename(tmp, pointer, _rename_options(spark, overwrite))
    own = _written.setdefault(root.rstrip("/"), [])
    own.append(target)
    while len(own) > KEPT_VERSIONS:
        fs.delete(jvm.org.apache.hadoop.fs.Path(own.pop(0)), True)
    return target


def _rename_options(spark: SparkSession, option):
    gateway = spark.sparkContext._gateway
    arr = gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = option
    return arr


def current_version(spark: SparkSession, root: str) -> int | None:
    fs, _ = file_system(spark, root)
    jvm = spark.sparkContext._jvm
    pointer = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
    text = reader.readLine()
    reader.close()
    return int(text.strip())


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The version the pointer names; an empty frame before the first version."""
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/v={version}")


def with_day(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("day", F.to_date(F.col(ts_col)))
