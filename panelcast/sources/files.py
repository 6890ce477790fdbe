"""File scans and the table sink: headered CSV, one file per key, partitioned writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
"""Timestamps in written CSV keep microseconds (Spark's default text form keeps milliseconds)."""


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: str, multiline: bool = False,
             timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> DataFrame:
    """Headered CSV with a declared schema; quoted fields may hold commas and doubled
    quotes; an empty field is missing. ``multiline`` only for article text with newlines."""
    return (spark.read.schema(schema)
                 .option("header", True).option("quote", '"').option("escape", '"')
                 .option("timestampNTZFormat", timestamp_format)
                 .option("multiLine", multiline).option("mode", "PERMISSIVE")
                 .csv(path if isinstance(path, str) else list(path)))


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of the entries directly inside ``folder`` on any Hadoop file system (one
    listing on the driver; empty when the folder is missing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    return {st.getPath().getName() for st in fs.listStatus(p)}


def read_keyed_files(spark: SparkSession, folder: str, keys: Sequence[str], layouts: dict[str, str],
                     key_col: str = "ticker", ext: str = ".csv") -> DataFrame:
    """One file per key (``<folder>/<key><ext>``, a file or a folder of part files), read
    with one multi-path scan per header layout and unioned by name; the key comes from
    the file path. Keys without a file are skipped; columns a layout lacks are NULL.

    ``layouts`` maps a layout's schema DDL to the keys whose files use it; a key not
    listed uses the first layout.
    """
    present = list_names(spark, folder)
    wanted = [k for k in keys if f"{k}{ext}" in present]
    by_layout: dict[str, list[str]] = {s: [] for s in layouts}
    first = next(iter(layouts))
    for k in wanted:
        schema = next((s for s, ks in layouts.items() if k in ks), first)
        by_layout[schema].append(f"{folder.rstrip('/')}/{k}{ext}")
    out = None
    # A key's file sits directly in the folder; a key written as a folder of part files
    # is one level deeper, and then the key is the name of that folder.
    seg = F.split(F.col("_metadata.file_path"), "/")
    folder_name = folder.rstrip("/").split("/")[-1]
    name = F.when(F.element_at(seg, -2) == F.lit(folder_name), F.element_at(seg, -1)).otherwise(F.element_at(seg, -2))
    key = F.regexp_replace(name, ext.replace(".", "[.]") + "$", "")
    for schema, paths in by_layout.items():
        if not paths:
            continue
        df = read_csv(spark, paths, schema).withColumn(key_col, key)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise FileNotFoundError(f"no files for the given keys in {folder}")
    return out


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                dynamic: bool = True) -> None:
    """Overwrite a table; with ``partition_by``, only the partitions present in ``df`` are
    replaced (dynamic partition overwrite), one folder per key value."""
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = (w.option("header", True).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT))
    if partition_by:
        w = w.partitionBy(*partition_by)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.save(path)
