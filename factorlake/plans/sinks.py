"""Writing tables: append, keyed upsert and partition replacement on Parquet.

Plain Parquet has no MERGE or DELETE, so a keyed upsert reads the partitions
its batch touches, merges them with the batch, cuts the lineage with a
reliable checkpoint (in the cluster's shared checkpoint folder) and rewrites
exactly those partitions with dynamic partition overwrite.  The partition
column must be part of the key.  Writers are single-writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlake.functions.columns import json_payload_columns
from factorlake.session import shared_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Hash-distribute rows on the partition columns so that each partition
    value is written by exactly one task (one file per value).  The count is
    explicit: adaptive execution would otherwise coalesce a small shuffle
    into a single task that writes every partition folder serially."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *partition_by)


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_one_file(df: DataFrame, path: str, form: str, **options) -> None:
    """Write all rows, which must fit one task, as the single file ``path``,
    replacing an earlier one.  Spark writes folders: the part file is written to
    a new folder beside it and takes the name when it is complete."""
    spark = df.sparkSession
    folder = f"{path}-{uuid.uuid4().hex}"
    df.coalesce(1).write.options(**options).format(form).save(folder)
    fs, p = _fs_path(spark, folder)
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    part = fs.globStatus(hadoop.Path(f"{folder}/part-*"))[0].getPath()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        part, fs.makeQualified(hadoop.Path(path)), overwrite)
    remove_own_folder(spark, folder)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def create_table_if_absent(spark: SparkSession, path: str, schema, partition_by=None) -> bool:
    """Create an empty Parquet table with ``schema``; True if created."""
    if table_exists(spark, path):
        return False
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def table_schema(spark: SparkSession, path: str, known: T.StructType) -> T.StructType:
    """The ``known`` columns and any others that the table's files hold.  A
    partitioned table without rows has no file to take a schema from."""
    try:
        held = spark.read.option("mergeSchema", "true").parquet(path).schema.fields
    except AnalysisException:
        held = []
    names = set(known.names)
    return T.StructType([*known.fields, *[f for f in held if f.name not in names]])


def stored_rows(spark: SparkSession, path: str, known: T.StructType) -> DataFrame:
    """The table's rows with the ``known`` columns, none if it is absent or
    empty; columns that older files lack are NULL."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], known)
    return spark.read.schema(known).parquet(path)


def _columns(spark: SparkSession, path: str, batch: T.StructType, table: T.StructType | None) -> T.StructType:
    """The table's columns: those of the batch and the declared ones, or, where
    none are declared, those that its files hold (which opens every footer)."""
    if table is None:
        return table_schema(spark, path, batch)
    return T.StructType([*batch.fields, *[f for f in table.fields if f.name not in batch.names]])


def observed(observation: Observation) -> dict:
    """The observed figures; none if Spark found the plan to be empty, and left
    it out together with the observation."""
    return observation.get if observation._jo.getRow().size() else {}


def append_rows(df: DataFrame, path: str, partition_by=None, table: T.StructType | None = None) -> int:
    """Append rows by column name and return their number; columns that only
    the table has are NULL; payload columns (metadata, raw data, error details)
    are stored as JSON.  ``table`` declares the table's columns."""
    spark = df.sparkSession
    written = Observation()
    df = json_payload_columns(df).observe(written, F.count(F.lit(1)).alias("rows"))
    if table_exists(spark, path):
        columns = _columns(spark, path, df.schema, table).fields
        df = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in columns])
    if partition_by:
        # One writing task per partition value: one file per partition.
        by_partition(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)
    return int(observed(written).get("rows") or 0)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic overwrite).
    With no rows, nothing is replaced."""
    (by_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """The partition values that a table has folders for, by their names alone."""
    fs, p = _fs_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return {name.partition("=")[2] for name in names if name.startswith(f"{column}=")}


def replace_date_range(df: DataFrame, path: str, start, end) -> None:
    """Replace the dates from ``start`` to ``end`` by the rows of ``df``.  Dates
    without rows are emptied; a dynamic overwrite would leave them as they are."""
    spark = df.sparkSession
    if not table_exists(spark, path):
        return replace_partitions(df, path, ["date"])
    df = df.checkpoint(eager=True)
    replace_partitions(df, path, ["date"])
    held = {row.date.isoformat() for row in df.select("date").distinct().collect()}  # days of a range
    empty = spark.createDataFrame([], df.drop("date").schema)
    for day in partition_values(spark, path, "date") - held:
        if start.isoformat() <= day <= end.isoformat():
            empty.write.mode("overwrite").parquet(f"{path}/date={day}")


def check_unique(df: DataFrame, keys: list[str]) -> int:
    """The number of rows; fails if the batch holds a key twice (an upsert
    would be ambiguous)."""
    counts = df.groupBy(*keys).count()
    rows, most = counts.agg(F.sum("count"), F.max("count")).first()
    if (most or 0) > 1:
        duplicate = counts.where(F.col("count") > 1).first()
        raise ValueError(f"duplicate keys in upsert batch: {duplicate.asDict()}")
    return rows or 0


def upsert_rows(batch: DataFrame, path: str, keys: list[str], partition_by: list[str],
                update_columns: list[str] | None = None, order_by: list[str] | None = None,
                table: T.StructType | None = None) -> int:
    """Update matched keys and insert new ones; never delete.  Returns the
    number of rows in the batch, which is computed once.  ``table`` declares the
    table's columns.

    Matched rows take the batch's values for ``update_columns`` (default all
    non-key columns), NULLs included, and keep what they have in columns that
    the batch lacks.  With ``order_by`` the batch row only
    wins when it is not older than the stored row by those columns, which
    makes replays and out-of-order batches converge.
    """
    spark = batch.sparkSession
    assert set(partition_by) <= set(keys), "partition columns must be part of the key"
    shared_dir(spark)  # make sure the reliable checkpoint folder is set
    batch = batch.checkpoint(eager=True)
    rows = check_unique(batch, keys)
    if not table_exists(spark, path):
        by_partition(batch, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return rows
    if not rows:
        return 0
    schema = _columns(spark, path, batch.schema, table)
    kept = [c for c in schema.names if c not in batch.columns]
    existing = stored_rows(spark, path, schema)
    touched = batch.select(*partition_by).distinct()
    current = existing.join(touched, partition_by, "left_semi")
    update_columns = update_columns or [c for c in batch.columns if c not in keys]
    b = batch.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in batch.columns if c not in keys],
                     F.lit(True).alias("_in_batch"))
    cur = current.select(*keys, *kept, *[F.col(c).alias(f"_o_{c}") for c in batch.columns if c not in keys],
                         F.lit(True).alias("_in_table"))
    j = b.join(cur, keys, "full_outer")
    take_new = F.col("_in_batch").isNotNull()
    if order_by:
        newer = F.struct(*[F.col(f"_n_{c}") for c in order_by]) >= F.struct(*[F.col(f"_o_{c}") for c in order_by])
        take_new = take_new & (F.col("_in_table").isNull() | newer)
    merged = j.select(*keys, *[
        (F.when(take_new, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")) if c in update_columns
         else F.coalesce(F.col(f"_o_{c}"), F.col(f"_n_{c}"))).alias(c)
        for c in batch.columns if c not in keys], *kept).select(*schema.names)
    frozen = merged.checkpoint(eager=True)
    replace_partitions(frozen, path, partition_by)
    return rows
