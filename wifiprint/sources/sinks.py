"""Writers for stage tables and the exported dataset."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Upper bound of rows per written file, so a busy area is split across files.
MAX_RECORDS_PER_FILE = 2_000_000


def stage_write(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a stage table and return it read back, which also cuts the lineage:
    later steps restart from the files, not from the whole upstream plan."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_area(
    df: DataFrame, path: str, sort_cols: list[str] | None = None
) -> None:
    """Overwrite ``path`` partitioned by ``area_id``.

    Range-partitioning on (area_id, sort keys) keeps every task's slice
    contiguous and bounded even when one area holds most rows; each file is
    sorted by the sort keys.  Without sort keys the rows are rebalanced by
    area: adaptive execution splits a busy area over several tasks and packs
    small areas together.
    """
    keys = ["area_id"] + (sort_cols or [])
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if sort_cols else df.hint("rebalance", "area_id")
    (
        out.write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("area_id")
        .parquet(path)
    )


def read_by_area(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_by_area` with its declared schema, so the
    ``area_id`` partition values keep their string type."""
    return spark.read.schema(schema).parquet(path)


def _folders_of_batches(spark: SparkSession, table: str, level: str, batches: list[str]) -> dict[str, set[str]]:
    """Partition folders stored for some batches, each with its files. They are listed at once."""
    try:
        files = spark.read.schema(f"{level} string").option("basePath", table).parquet(f"{table}/{level}={{{','.join(batches)}}}").inputFiles()
    except AnalysisException:  # nothing stored yet
        return {}
    folders: dict[str, set[str]] = {}
    for file in map(unquote, files):
        folder, _, name = file.rpartition("/")
        folders.setdefault(folder, set()).add(name)
    return folders


def replace_batches(rows: DataFrame, table: str, partitions: list[str], batches: list[str], **options: str) -> None:
    """Store ``rows`` in ``table`` in place of all that it holds of ``batches``.

    Batches are values of the first of the ``partitions``. Partitions with new rows are replaced as the write
    commits. Those of the same batches that get no row this time are then overwritten with empty files. A run
    that stops in between leaves old rows, which the next run of the batch replaces.
    """
    spark, level = rows.sparkSession, partitions[0]
    before = _folders_of_batches(spark, table, level, batches) if batches else {}
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
    writer.partitionBy(*partitions).parquet(table)
    if before:
        nothing = rows.drop(*partitions).limit(0)
        now = _folders_of_batches(spark, table, level, batches)
        for folder in (f for f, names in before.items() if now.get(f) == names):
            nothing.write.mode("overwrite").parquet(folder)
