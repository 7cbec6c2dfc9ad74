"""Row counts and column metadata of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.sources.tables import INPUT_TABLES, table_path


def required_columns(df: DataFrame) -> set[str]:
    """Columns that the first file of a Parquet table declares as never null.
    Spark reports every column it reads as nullable; the file's footer knows."""
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = df.inputFiles()
    if not files:
        return set()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(files[0])), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        fields = reader.getFooter().getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if f.getRepetition().toString() == "REQUIRED"}
    finally:
        reader.close()


def table_inventory(spark: SparkSession, data_dir: str, tables=INPUT_TABLES) -> DataFrame:
    """One row per table and column: row count (duplicates included), column
    name, Spark type name and declared nullability.  Counts are aggregates on
    the executors; only the schemas (metadata) are read on the driver."""
    columns, counts = [], None
    for name in tables:
        df = spark.read.parquet(table_path(data_dir, name))
        required = required_columns(df)
        for f in df.schema.fields:
            columns.append((name, f.name.lower(), f.dataType.simpleString(), f.name not in required))
        c = df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    meta = spark.createDataFrame(columns, "table_name string, column_name string, data_type string, nullable boolean")
    return (meta.join(counts, "table_name")
            .select("table_name", "row_count", "column_name", "data_type", "nullable"))
