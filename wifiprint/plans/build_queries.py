"""Named queries of the dataset build over a table folder.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; defaults are those of the daily job (run date
2024-04-12, seed 42).  Queries whose job writes a stage table or dataset
write it under a new folder in the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.config import PARTNER_BOX_TYPES, BuildParams, as_date
from wifiprint.functions.numbers import integer_of
from wifiprint.operators import access_points as ap
from wifiprint.operators import partner
from wifiprint.operators.ap_refine import ap_location_refine as _ap_location_refine, refine_input
from wifiprint.operators.areas import assign_areas, region_origin as _region_origin, region_table
from wifiprint.operators.features import (
    KEY_TYPES,
    POINT_COLUMNS,
    ap_table,
    dataset_parts,
    feature_cast as _feature_cast,
    keyed_features,
    survey_point_table,
    survey_points as survey_points_of,
)
from wifiprint.operators.positioning import knn_positions, point_vectors
from wifiprint.operators.quality import date_window_filter as _window, gt_quality_filter as _quality, good_scans
from wifiprint.plans import dataset as ds
from wifiprint.sources.sinks import read_by_area, stage_write
from wifiprint.sources.tables import Tables, run_dir

P = BuildParams()


def _t(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(spark, sf_dir)


def _observations(spark: SparkSession, sf_dir: str, params: BuildParams = P) -> DataFrame:
    t = _t(spark, sf_dir)
    words = ap.blocklist_keywords(t.ssid_keywords())
    return ds.observations(t.wifi_scans(), t.area_boxes(), t.area_polygons(), words, params)


def _stationary(spark: SparkSession, sf_dir: str, params: BuildParams = P) -> DataFrame:
    t = _t(spark, sf_dir)
    words = ap.blocklist_keywords(t.ssid_keywords())
    return ds.stationary_observations(t.wifi_scans(), t.area_boxes(), t.area_polygons(), words, params)


# --- stage 1 -----------------------------------------------------------------

def date_window_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scans of the 29-day build window (run date minus 30 to minus 2 days)."""
    return _window(_t(spark, sf_dir).wifi_scans(), P.as_of, P.window_begin_days, P.window_end_days)


def gt_quality_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All scans whose ground-truth fix passes the quality rule."""
    return _quality(_t(spark, sf_dir).wifi_scans(), P.quality)


def good_scan_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage 1, written as the good-scan stage table."""
    good = good_scans(_t(spark, sf_dir).wifi_scans(), P)
    return stage_write(good, f"{run_dir(spark, 'good_scans')}/good_scans")


# --- stage 2 -----------------------------------------------------------------

def _good(spark: SparkSession, sf_dir: str) -> DataFrame:
    return good_scans(_t(spark, sf_dir).wifi_scans(), P)


def region_box_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Good scans times every rectangle containing them (edges included)."""
    return assign_areas(_good(spark, sf_dir), _t(spark, sf_dir).area_boxes(), None, cell=P.area_join_cell)


def region_polygon_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Good scans times every polygon whose interior contains them."""
    return assign_areas(_good(spark, sf_dir), None, _t(spark, sf_dir).area_polygons(), cell=P.area_join_cell)


def area_scan_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage 2, written as the area-scan stage table."""
    t = _t(spark, sf_dir)
    scans = ds.area_scans(t.wifi_scans(), t.area_boxes(), t.area_polygons(), P)
    return stage_write(scans, f"{run_dir(spark, 'area_scans')}/area_scans")


def region_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """South-west corner in degrees of every active rectangle."""
    return _region_origin(_t(spark, sf_dir).area_boxes())


def region_csv_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rectangle list with typed micro-degree bounds."""
    return region_table(_t(spark, sf_dir).area_boxes())


# --- stage 3 -----------------------------------------------------------------

def wifi_explode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Area scans flattened to one row per heard AP."""
    t = _t(spark, sf_dir)
    return ap.wifi_explode(ds.area_scans(t.wifi_scans(), t.area_boxes(), t.area_polygons(), P))


def ssid_blocklist_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observations without phones, vehicles, pocket routers and appliances."""
    return _observations(spark, sf_dir)


def ap_observation_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area, MAC and SSID: observation count and the sorted positions."""
    return ap.ap_observation_stats(_observations(spark, sf_dir), with_positions=True)


def ap_recency_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area, MAC and SSID: rows of the last 5 days of the window and older rows."""
    return ap.ap_recency_counts(_observations(spark, sf_dir), P.window_end, P.recent_days)


def ap_centroid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area, MAC and SSID: count and mean position."""
    return ap.ap_centroid(_observations(spark, sf_dir))


def ap_min_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups with at least 10 observations."""
    stats = ap.ap_observation_stats(_observations(spark, sf_dir), with_positions=False)
    return ap.ap_min_support(stats, P.min_support)


def area_ap_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area, the supported APs with their count and centre."""
    return ap.ap_min_support(ap.ap_centroid(_observations(spark, sf_dir)), P.min_support)


def ap_observation_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage 3, written as the observation stage table."""
    obs = ap.ap_observation_build(_observations(spark, sf_dir), P)
    return stage_write(obs.select(*ap.observation_columns()), f"{run_dir(spark, 'observations')}/observations")


def ap_grid_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per MAC over supported groups: snapped coordinate ranges and the movable flag."""
    stats = ap.ap_group_stats(_observations(spark, sf_dir), P)
    supported = stats.where(F.col("total") >= P.min_support)
    return ap.grid_spread(supported, P.spread_limit)


# --- stage 4 -----------------------------------------------------------------

def stationary_observation_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage 4, written as the stationary observation stage table."""
    return _stored_stationary(spark, sf_dir)


def ap_rssi_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area and MAC: observation count and integer RSSI min, max and mean."""
    rssi = integer_of("apSignalStrength", "int")
    return (
        _stationary(spark, sf_dir)
        .withColumn("_rssi", rssi)
        .groupBy("area_id", "apMACAddress")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count("_rssi").alias("n_rssi"),
            F.min("_rssi").alias("min_rssi"),
            F.max("_rssi").alias("max_rssi"),
            F.avg("_rssi").alias("avg_rssi"),
        )
    )


# --- stage 5 -----------------------------------------------------------------

def feature_cast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stationary observations with integer accuracy, satellites, AP count and
    long pressure."""
    return _feature_cast(_stationary(spark, sf_dir).select(*ap.observation_columns()))


def _stored_stationary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stationary observations as a stage table, since the feature tables read them several times."""
    obs = _stationary(spark, sf_dir).select(*ap.observation_columns())
    return stage_write(obs, f"{run_dir(spark, 'stationary')}/stationary")


def _parts(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return dataset_parts(stage_write(_stationary(spark, sf_dir), f"{run_dir(spark, 'stationary')}/stationary"), P)


def _aps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ap_table(_stationary(spark, sf_dir))


def _points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return survey_point_table(keyed_features(_stationary(spark, sf_dir)), P)


def survey_point_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dense point ids per area over the typed point key."""
    pts = survey_points_of(keyed_features(_stationary(spark, sf_dir)))
    return pts.select("area_id", "tp_id", *[F.col(f"pk.{n}").alias(n) for n, _ in KEY_TYPES])


def ap_dense_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dense AP ids per area in binary MAC order."""
    return _aps(spark, sf_dir).select("area_id", "apMACAddress", "ap_id")


def ap_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The AP dictionary: id, MAC, greatest SSID and bandwidth."""
    return _aps(spark, sf_dir).select(*ds.AP_COLUMNS)


def survey_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per survey point of each area."""
    return survey_points_of(keyed_features(_stationary(spark, sf_dir))).select(*POINT_COLUMNS)


def train_validation_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each point's split (about 80% train, 20% validation)."""
    return _points(spark, sf_dir).select("area_id", "tp_id", "split")


def split_reindex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Point ids renumbered from 1 within area and split."""
    return _points(spark, sf_dir).select("area_id", "tp_id", "split", "new_tp_id")


def ordered_points(spark: SparkSession, sf_dir: str, split: str = "train") -> DataFrame:
    """One split's point table, written partitioned by area and returned in
    (area_id, tp_id) order."""
    pts = _points(spark, sf_dir).where(F.col("split") == split).select(*ds.TP_COLUMNS)
    path = f"{run_dir(spark, 'ordered_points')}/{split}/tp"
    ds.write_by_area(pts, path, ["tp_id"])
    return read_by_area(spark, path, pts.schema).select(*ds.TP_COLUMNS).orderBy("area_id", "tp_id")


def rssi_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both splits' sparse RSSI rows."""
    return _parts(spark, sf_dir)["rssi"]


def dataset_split_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area: points per split, AP count and RSSI rows per split."""
    parts = _parts(spark, sf_dir)
    return ds.split_summary(parts["points"], parts["aps"], parts["rssi"])


def fingerprint_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily build; returns both splits' written RSSI rows."""
    t = _t(spark, sf_dir)
    folder = ds.fingerprint_dataset(
        spark, t.wifi_scans(), t.area_boxes(), t.area_polygons(), t.ssid_keywords(),
        run_dir(spark, "datasets"), P,
    )
    return ds.read_rssi(spark, folder).select(
        "split", "area_id", "new_tp_id", "ap_id", "apMACAddress", "apSignalStrength"
    )


BACKFILL_FIRST = as_date("2024-03-20")
BACKFILL_LAST = as_date("2024-04-12")


def dataset_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily builds for 2024-03-20 to 2024-04-12, each summarised per area."""
    t = _t(spark, sf_dir)
    scans = t.wifi_scans()
    done = ds.dataset_backfill(
        spark, scans, t.area_boxes(), t.area_polygons(), t.ssid_keywords(),
        run_dir(spark, "backfill"), BACKFILL_FIRST, BACKFILL_LAST, P,
    )
    frames = [ds.written_summary(spark, folder).select(F.lit(day).alias("as_of"), "*") for day, folder in done]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- partner feed --------------------------------------------------------------

def partner_wifi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partner rows with their packed Wi-Fi text unpacked."""
    return partner.partner_wifi(_t(spark, sf_dir).partner_rows())


def partner_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partner rows in the good-scan shape."""
    return partner.partner_feed_ingest(_t(spark, sf_dir).partner_rows())


def source_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Good client scans plus every partner scan."""
    t = _t(spark, sf_dir)
    return partner.source_union(good_scans(t.wifi_scans(), P), partner.partner_feed_ingest(t.partner_rows()))


def partner_area_scan_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Client and partner scans assigned to areas (box rule for feeds 1-5 and 60)."""
    t = _t(spark, sf_dir)
    union = partner.source_union(good_scans(t.wifi_scans(), P), partner.partner_feed_ingest(t.partner_rows()))
    return assign_areas(
        union, t.area_boxes(), t.area_polygons(),
        box_types=PARTNER_BOX_TYPES, polygon_types=None, cell=P.area_join_cell,
    )


# --- dataset check -----------------------------------------------------------------

def knn_fingerprint_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validation points positioned from their 3 nearest training points in signal space."""
    parts = _parts(spark, sf_dir)
    return knn_positions(point_vectors(parts["rssi"]), parts["points"], k=3)


def ap_location_refine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Signal-weighted, median-trimmed position of every kept AP per area."""
    obs = stage_write(refine_input(_stationary(spark, sf_dir)), f"{run_dir(spark, 'refine')}/observations")
    return _ap_location_refine(obs)
