"""Stage 1: the build window and the ground-truth quality filter.

The window is a plain predicate on the ``collect_dt`` partition column with
literal bounds, so Spark prunes partitions (or row groups) at the scan.  The
quality rule reads numeric text once per field and combines the four branches
into one boolean expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifiprint.config import BuildParams, QualityLimits
from wifiprint.functions.geo import point_of
from wifiprint.functions.numbers import decimal_of, truncated
from wifiprint.schema import GOOD_SCAN_FIELDS


def date_window_filter(
    scans: DataFrame, as_of: dt.date, begin: int = 30, end: int = 2
) -> DataFrame:
    """Keep rows with ``as_of - begin <= collect_dt <= as_of - end``."""
    lo = as_of - dt.timedelta(days=begin)
    hi = as_of - dt.timedelta(days=end)
    return scans.where(F.col("collect_dt").between(F.lit(lo), F.lit(hi)))


def quality_parts(limits: QualityLimits = QualityLimits()) -> dict[str, Column]:
    """The quality rule's building blocks as columns (NULL means 'missing')."""
    n_aps = decimal_of("wifiinfocnt")
    io = decimal_of("in_out_none")
    prov = decimal_of("provider")
    acc = decimal_of("gt_accuracy")
    sat = truncated("gt_numsat")
    dop = decimal_of("gt_dop")
    ctype = decimal_of("collecttype")
    outdoor = (
        (io == 2)
        & (prov == limits.outdoor_provider)
        & (acc < limits.outdoor_max_accuracy)
        & (sat > limits.outdoor_min_numsat)
        & (dop < F.lit(limits.outdoor_max_dop).cast("decimal(10,4)"))
    )
    indoor = (io == 1) & (prov != 0) & (acc < limits.indoor_max_accuracy)
    unknown = (io == 0) & (prov != 0) & (acc < limits.unknown_max_accuracy)
    tagged = (
        (ctype == limits.tagged_type)
        & (acc < limits.tagged_max_accuracy)
        & (sat > limits.tagged_min_numsat)
    )
    enough_aps = n_aps > limits.min_aps
    passes = F.coalesce(
        enough_aps & (F.coalesce(outdoor, F.lit(False)) | F.coalesce(indoor, F.lit(False))
                      | F.coalesce(unknown, F.lit(False)) | F.coalesce(tagged, F.lit(False))),
        F.lit(False),
    )
    return {
        "passes": passes,
        "enough_aps": F.coalesce(enough_aps, F.lit(False)),
        "has_accuracy": acc.isNotNull(),
    }


def passes_quality(limits: QualityLimits = QualityLimits()) -> Column:
    """Boolean column: the scan's position is trustworthy and it heard > 2 APs."""
    return quality_parts(limits)["passes"]


def gt_quality_filter(scans: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    return scans.where(passes_quality(limits))


def gt_point_project(scans: DataFrame) -> DataFrame:
    """Narrow to the good-scan columns and add ``gt_point`` (lon, lat) decimals."""
    cols = [
        point_of("gt_longitude", "gt_latitude").alias("gt_point") if c == "gt_point" else F.col(c)
        for c in GOOD_SCAN_FIELDS
    ]
    return scans.select(*cols)


def good_scans(scans: DataFrame, params: BuildParams = BuildParams()) -> DataFrame:
    """Stage 1: window, quality filter and projection, in that order."""
    windowed = date_window_filter(
        scans, params.as_of, params.window_begin_days, params.window_end_days
    )
    return gt_point_project(gt_quality_filter(windowed, params.quality))
