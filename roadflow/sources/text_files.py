"""Text deliveries: monthly CSV tables and the GB18030-encoded emission file."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators.frames import union_by_name
from roadflow.session import written
from roadflow.sources.tables import SCHEMAS


def _headers(spark: SparkSession, paths: list[str] | str, columns: set[str], encoding: str) -> dict[tuple[str, ...], list[str]]:
    """The files by the order of their columns; a file without a header that names them all is an error."""
    # A separator that texts don't hold gives whole lines, decoded as the table will be.
    lines = spark.read.schema("line string").option("sep", "\x01").option("quote", "").option("encoding", encoding).csv(paths)
    named = F.forall(F.array(*[F.lit(c) for c in sorted(columns)]), lambda c: F.instr(F.col("line"), c) > 0)
    # One row per file.
    found = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.max(F.when(named, F.col("line"))).alias("header")).collect()
    orders: dict[tuple[str, ...], list[str]] = {}
    for r in found:
        header = tuple(h.strip("\ufeff \r") for h in next(csv.reader([r["header"] or ""]), []))
        if not columns <= set(header):
            raise ValueError(f"{r['file']} has no header line with {', '.join(sorted(columns))}")
        orders.setdefault(header, []).append(r["file"])
    return orders


def read_csv_table(spark: SparkSession, path: str, name: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the CSV files in a folder under a table's declared schema, columns by their names in each file's header.

    Files may have their columns in different orders, and others besides, which
    are left out.  Columns that the folders name, as in year=2021, needn't be in
    the files.
    """
    schema = SCHEMAS[name]
    in_folders = {f.name for f in spark.read.schema("line string").csv(path).schema} - {"line"}
    parts = []
    for header, files in _headers(spark, path, set(schema.names) - in_folders, encoding).items():
        fields = [schema[h] if h in schema.names else T.StructField(h, T.StringType()) for h in header]
        reader = spark.read.schema(T.StructType(fields)).option("header", "true").option("encoding", encoding).option("mode", "PERMISSIVE")
        if in_folders:
            reader = reader.option("basePath", path)
        rows = reader.csv(files)
        parts.append(rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]))
    return union_by_name(parts) if parts else spark.createDataFrame([], schema)


def read_emission_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly emission file, which is delivered in GB18030.

    Spark 4 accepts character sets such as GB18030 only while
    ``spark.sql.legacy.javaCharsets`` is on.  So the rows are written at once,
    and the session's setting is put back.
    """
    setting = "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        return written(read_csv_table(spark, path, "road_emissions", encoding="GB18030"), "emission_text")
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def write_csv_by_month(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, one folder per (year, month)."""
    df.write.mode("overwrite").option("header", "true").partitionBy("year", "month").csv(path)
