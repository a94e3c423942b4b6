"""Named monitoring and upkeep queries of the scan table over a table folder.

Defaults are those of the daily job (run date 2024-04-12).  Queries whose job
writes files write under a new folder in the shared ``spark.checkpoint.dir``
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wifiprint.config import BuildParams
from wifiprint.operators import access_points as ap
from wifiprint.operators import monitoring as mon
from wifiprint.operators import reports
from wifiprint.operators.quality import date_window_filter as _window, gt_quality_filter
from wifiprint.plans import dataset as ds
from wifiprint.schema import STORED_SCAN_SCHEMA
from wifiprint.sources import scan_table
from wifiprint.sources.tables import Tables, run_dir

P = BuildParams()


def _scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir).wifi_scans()


def _area_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return ds.area_scans(t.wifi_scans(), t.area_boxes(), t.area_polygons(), P)


def daily_ingest_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per collection day and feed: rows, devices, AP entries, unusable positions."""
    return mon.daily_ingest_summary(_scans(spark, sf_dir))


def area_coverage_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area and day: scans, devices and distinct APs of the area scans."""
    return mon.area_coverage_daily(_area_scans(spark, sf_dir))


def approx_area_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area and day: scans and an estimate of the distinct devices."""
    return mon.approx_area_devices(_area_scans(spark, sf_dir))


def device_contribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device: scans, trustworthy scans, active days and models."""
    return mon.device_contribution(_scans(spark, sf_dir), P.quality)


def quality_branch_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed and fix context of the window's scans: how many pass and why not."""
    window = _window(_scans(spark, sf_dir), P.as_of, P.window_begin_days, P.window_end_days)
    return mon.quality_branch_breakdown(window, P.quality)


def late_scan_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per collection day: how late scans were stored."""
    return mon.late_scan_report(_scans(spark, sf_dir), P.zone, P.window_end_days)


def cell_id_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every scan's LTE or NR cell id split into station and sector."""
    return mon.cell_id_enrich(_scans(spark, sf_dir))


def scan_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The scan table without exact repeated rows."""
    return mon.scan_dedup(_scans(spark, sf_dir))


def approx_hot_macs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MACs heard in a large share of all AP entries, with their counts."""
    return mon.approx_hot_macs(_scans(spark, sf_dir))


def approx_ap_rssi_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area and kept AP: approximate RSSI percentiles."""
    t = Tables(spark, sf_dir)
    words = ap.blocklist_keywords(t.ssid_keywords())
    stationary = ds.stationary_observations(t.wifi_scans(), t.area_boxes(), t.area_polygons(), words, P)
    return mon.approx_rssi_quantiles(stationary)


def scan_table_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The scan table rewritten as few large files per day and feed, read back."""
    path = f"{run_dir(spark, 'compact')}/wifi_scans"
    scan_table.scan_table_compact(_scans(spark, sf_dir), path)
    return scan_table.read_compacted(spark, path, STORED_SCAN_SCHEMA)


def scan_table_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The scan table exported as ORC and '^'-delimited text; the text read back."""
    root = run_dir(spark, "export")
    scans = _scans(spark, sf_dir)
    scan_table.scan_table_export(scans, f"{root}/orc", f"{root}/text")
    return scan_table.read_text_export(spark, f"{root}/text", scans.columns)


def _window_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _window(_scans(spark, sf_dir), P.as_of, P.window_begin_days, P.window_end_days)


def quality_limit_derivation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality filter's limits derived anew from the window's scans."""
    return reports.quality_limits(_window_scans(spark, sf_dir))


def position_source_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Errors of the satellite, fused and Wi-Fi positions that phones report with good scans."""
    return reports.source_accuracy(gt_quality_filter(_window_scans(spark, sf_dir), P.quality))


def cell_station_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where mobile base stations are, from the good scans that they served."""
    return reports.station_map(gt_quality_filter(_window_scans(spark, sf_dir), P.quality))


def dataset_change_report(spark: SparkSession, sf_dir: str, days_between: int = 7) -> DataFrame:
    """APs that the current build gains, loses or moves compared with the one ``days_between`` earlier."""
    t = Tables(spark, sf_dir)
    words = ap.blocklist_keywords(t.ssid_keywords())

    def build(as_of: dt.date) -> DataFrame:
        params = replace(P, as_of=as_of)
        return ds.stationary_observations(t.wifi_scans(), t.area_boxes(), t.area_polygons(), words, params)

    return reports.dataset_changes(build(P.as_of - dt.timedelta(days=days_between)), build(P.as_of))
