"""Reading, saving and naming helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.sources.sinks import stage_write
from wifiprint.sources.tables import run_dir

#: The white space that separates words and surrounds lines.
WHITE_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps restart from these files when an executor is lost, and a table
    that several steps read is computed once."""
    return stage_write(df, run_dir(df.sparkSession, job))


def replace_columns(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """``df`` with the columns ``new`` at the end; columns of the same name, in any
    case, give way to them."""
    taken = {name.lower() for name in new}
    old = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*old, *(col.alias(name) for name, col in new.items()))


def free_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, or the first of ``wanted_``, ``wanted__`` ... that no column has."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
