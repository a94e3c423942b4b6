"""Scan tables written by earlier parser versions, read as one table.

Each version stored more columns than the one before. A file's own footer tells which version wrote it, so files may lie
side by side under any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.schema import EXTENSION_FIELDS, SCAN_COLUMNS, SCAN_SCHEMA, cell_columns

_THIRD_CARRIER = ["cell_s3_ta", "cell2_s3_ta"]
_EXTENSION = [*EXTENSION_FIELDS, "airpressinfoflag", "delta", "airpressdatacnt", "airpress_data"]
#: What each layout added to the one before, named by its number of columns. The first holds all other columns.
ADDED = {
    107: ["wificonnApMac", "whficonnCh"],
    111: ["cell_pci", "cell_tac", "cell_bandwidth", "cell_sinr"],
    175: [*_EXTENSION, *(n for n, _ in cell_columns("cell2_") if n not in _THIRD_CARRIER)],
    177: _THIRD_CARRIER,
}
FIRST = 105


def layout_columns(layout: int) -> list[str]:
    """The columns of a layout, in the order of the newest one."""
    if layout != FIRST and layout not in ADDED:
        raise ValueError(f"there is no scan layout of {layout} columns")
    later = {name for size, names in ADDED.items() if size > layout for name in names}
    return [name for name, _ in SCAN_COLUMNS if name not in later]


def _plain(path: Column) -> Column:
    """One spelling for local paths, which Spark writes with one or three slashes."""
    return F.regexp_replace(path, "^file:/+", "/")


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    newest = {name for name, _ in SCAN_COLUMNS}
    for batch in batches:
        layouts = []
        for path in batch.column("path").to_pylist():
            store, inner = pyarrow.fs.FileSystem.from_uri(path)
            with store.open_input_file(inner) as file:
                names = set(pq.read_schema(file).names)
            names |= {part.partition("=")[0] for part in inner.split("/") if "=" in part}  # partition columns
            layouts.append(len(names & newest))
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(layouts, pa.int32())], ["path", "layout"])


def file_layouts(spark: SparkSession, table: str) -> DataFrame:
    """Each Parquet file of ``table`` with its ``layout``. Tasks read the footers, and nothing else of the files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(table)
    return files.select(_plain(F.col("path")).alias("path")).mapInArrow(_footers, "path string, layout int")


def read_scan_layouts(spark: SparkSession, table: str) -> DataFrame:
    """All rows of ``table`` with the 177 columns of the newest layout, null where a row's own ``layout`` has none."""
    scans = spark.read.schema(SCAN_SCHEMA).parquet(table).withColumn("_path", _plain(F.col("_metadata.file_path")))
    layouts = file_layouts(spark, table).withColumnRenamed("path", "_path")
    return scans.join(layouts, "_path").select("layout", *(name for name, _ in SCAN_COLUMNS))
