"""Reference SQL (DuckDB dialect) for the dataset-build queries.

Each constant states, over the input tables registered as views under their
own names, what the query of the same name in ``build_queries`` returns with
its default parameters.  They are written independently of the Spark plans
(plain joins over all candidate pairs, window functions over all rows) and
serve as test oracles.
"""

from __future__ import annotations

# --- shared fragments ----------------------------------------------------------

_WS = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$'"
_NUM = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, {_WS}, '', 'g')"


def _num(c: str, typ: str = "DECIMAL(38,18)") -> str:
    return f"(CASE WHEN regexp_full_match({_trim(c)}, {_NUM}) THEN TRY_CAST({_trim(c)} AS {typ}) END)"


def _int_text(c: str, typ: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS {typ}) END)"


def _trunc(c: str, typ: str) -> str:
    return f"TRY_CAST(trunc({_num(c)}) AS {typ})"


AS_OF = "DATE '2024-04-12'"
WINDOW_LO = "DATE '2024-03-13'"
WINDOW_HI = "DATE '2024-04-10'"

_PASS = f"""coalesce({_num('wifiinfocnt')} > 2 AND (
    coalesce({_num('in_out_none')} = 2 AND {_num('provider')} = 2 AND {_num('gt_accuracy')} < 21
             AND trunc({_num('gt_numsat')}) > 11 AND {_num('gt_dop')} < 2.55, false)
 OR coalesce({_num('in_out_none')} = 1 AND {_num('provider')} <> 0 AND {_num('gt_accuracy')} < 35, false)
 OR coalesce({_num('in_out_none')} = 0 AND {_num('provider')} <> 0 AND {_num('gt_accuracy')} < 39, false)
 OR coalesce({_num('collecttype')} = 50 AND {_num('gt_accuracy')} < 21
             AND trunc({_num('gt_numsat')}) > 11, false)), false)"""

_GOOD_COLS = """collect_dt, collecttime, android_id, msmodel, in_out_none, collecttype, provider,
    struct_pack(lon := {lon}, lat := {lat}) AS gt_point,
    gt_latitude, gt_longitude, fused_latitude, fused_longitude, hps_latitude, hps_longitude,
    gps_latitude, gps_longitude, gps_accuracy, gps_velocity, gps_dop, gps_hepe, numgps,
    fused_accuracy, hps_accuracy, gt_accuracy, gt_velocity, gt_dop, gt_hepe, gt_numsat,
    airpress, wificonnssid, wificonnApMac, wifiinfocnt, wifiinfo""".format(
    lon=_num("gt_longitude", "DECIMAL(16,12)"), lat=_num("gt_latitude", "DECIMAL(16,12)")
)

_AREA_COLS = """collect_dt, collecttime, android_id, msmodel, in_out_none, collecttype, provider,
    gt_point, gt_latitude, gt_longitude, gt_accuracy, gt_dop, gt_hepe, gt_numsat, area_id,
    airpress, wificonnssid, wificonnApMac, wifiinfocnt, wifiinfo"""

_OBS_COLS = """collect_dt, collecttime, android_id, msmodel, in_out_none, collecttype, provider,
    gt_latitude, gt_longitude, gt_accuracy, gt_dop, gt_hepe, gt_numsat, area_id, airpress,
    wificonnssid, wificonnApMac, wifiinfocnt, apMACAddress, apSignalStrength, bandWidth, rtt,
    apSSID, channel"""

_GOOD = f"""
win AS (SELECT * FROM wifi_scans WHERE collect_dt BETWEEN {WINDOW_LO} AND {WINDOW_HI}),
good AS (SELECT {_GOOD_COLS} FROM win WHERE {_PASS}),
good_id AS (SELECT *, row_number() OVER () AS rid FROM good)"""

_BOXES = f"""
boxes AS (SELECT area_id,
    {_int_text(_trim('latitude_wifi_1'))} AS lat1, {_int_text(_trim('latitude_wifi_2'))} AS lat2,
    {_int_text(_trim('longitude_wifi_1'))} AS lon1, {_int_text(_trim('longitude_wifi_2'))} AS lon2
  FROM area_boxes),
box_hits AS (
  SELECT g.* EXCLUDE (area_id), b.area_id FROM (SELECT *, NULL AS area_id FROM good_id) g JOIN boxes b
    ON CAST(g.gt_point.lat AS DECIMAL(38,12)) * 1000000 BETWEEN b.lat1 AND b.lat2
   AND CAST(g.gt_point.lon AS DECIMAL(38,12)) * 1000000 BETWEEN b.lon1 AND b.lon2
  {{box_filter}})"""

_POLYGONS = """
rings AS (SELECT area_id, ring,
    CASE WHEN len(ring) > 1 AND ring[1] = ring[len(ring)] THEN len(ring) - 1 ELSE len(ring) END AS n
  FROM area_polygons),
edges AS (
  SELECT area_id,
    CAST(ring[i].lon AS DECIMAL(16,12)) AS x1, CAST(ring[i].lat AS DECIMAL(16,12)) AS y1,
    CAST(ring[(i % n) + 1].lon AS DECIMAL(16,12)) AS x2, CAST(ring[(i % n) + 1].lat AS DECIMAL(16,12)) AS y2
  FROM rings, LATERAL (SELECT unnest(range(1, n + 1)) AS i)),
pair_edges AS (
  SELECT g.rid, e.area_id,
    (e.x2 - e.x1) * (g.gt_point.lat - e.y1) - (g.gt_point.lon - e.x1) * (e.y2 - e.y1) AS cr,
    g.gt_point.lon AS px, g.gt_point.lat AS py, e.x1, e.y1, e.x2, e.y2
  FROM good_id g JOIN edges e ON g.gt_point.lon IS NOT NULL AND g.gt_point.lat IS NOT NULL),
inside AS (
  SELECT rid, area_id FROM pair_edges GROUP BY rid, area_id
  HAVING NOT bool_or(cr = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                     AND py BETWEEN least(y1, y2) AND greatest(y1, y2))
     AND sum(CASE WHEN (y1 > py) <> (y2 > py) AND sign(cr) * sign(y2 - y1) > 0 THEN 1 ELSE 0 END) % 2 = 1),
poly_hits AS (SELECT g.*, i.area_id FROM good_id g JOIN inside i USING (rid))"""

_TYPES_DEFAULT = "WHERE g.collecttype IN ('1','2','3','4','5','50')"

_AREA = (
    _GOOD + "," + _BOXES.format(box_filter=_TYPES_DEFAULT) + "," + _POLYGONS + f""",
area_scans AS (
  SELECT {_AREA_COLS} FROM box_hits UNION ALL SELECT {_AREA_COLS} FROM poly_hits)"""
)

_OBS = _AREA + f""",
exploded AS (SELECT a.* EXCLUDE (gt_point, wifiinfo, w), w.apMACAddress, w.apSignalStrength,
    w.bandWidth, w.rtt, w.apSSID, w.channel
  FROM (SELECT *, unnest(wifiinfo) AS w FROM area_scans) a),
kw AS (SELECT DISTINCT lower(keyword) AS k FROM ssid_keywords WHERE keyword <> ''),
obs AS (SELECT {_OBS_COLS} FROM exploded x
  WHERE NOT EXISTS (SELECT 1 FROM kw)
     OR (x.apSSID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM kw WHERE contains(lower(x.apSSID), kw.k))))"""

_LAT16 = _num("gt_latitude", "DECIMAL(16,12)")
_LON16 = _num("gt_longitude", "DECIMAL(16,12)")

_STATS = _OBS + f""",
grp AS (
  SELECT area_id, apMACAddress, apSSID, count(*) AS total,
    avg({_LON16}) AS center_lon, avg({_LAT16}) AS center_lat
  FROM obs GROUP BY area_id, apMACAddress, apSSID),
supported AS (SELECT * FROM grp WHERE total >= 10),
observations AS (
  SELECT o.*, s.center_lon, s.center_lat FROM obs o JOIN supported s
    ON o.area_id = s.area_id AND o.apMACAddress = s.apMACAddress
   AND o.apSSID IS NOT DISTINCT FROM s.apSSID),
snapped AS (
  SELECT apMACAddress,
    trunc(CAST(trunc(CAST({_LAT16} AS DECIMAL(38,12)) * 1000000) AS BIGINT) / 200) * 200 AS slat,
    trunc(CAST(trunc(CAST({_LON16} AS DECIMAL(38,12)) * 1000000) AS BIGINT) / 200) * 200 AS slon
  FROM observations),
spread AS (
  SELECT apMACAddress, CAST(max(slat) - min(slat) AS BIGINT) AS d_lat,
    CAST(max(slon) - min(slon) AS BIGINT) AS d_lon
  FROM snapped GROUP BY apMACAddress),
spread_flag AS (
  SELECT apMACAddress, d_lat, d_lon,
    CAST(trunc(sqrt(CAST(d_lat AS DOUBLE) ^ 2 + CAST(d_lon AS DOUBLE) ^ 2) / 10) AS BIGINT) AS spread
  FROM spread),
stationary AS (
  SELECT * FROM observations WHERE apMACAddress NOT IN (
    SELECT apMACAddress FROM spread_flag WHERE spread > 1130))"""

_FEATURES = _STATS + f""",
cast_obs AS (
  SELECT * REPLACE (
    {_trunc('gt_accuracy', 'INTEGER')} AS gt_accuracy, {_trunc('gt_numsat', 'INTEGER')} AS gt_numsat,
    {_trunc('wifiinfocnt', 'INTEGER')} AS wifiinfocnt, {_trunc('airpress', 'BIGINT')} AS airpress),
    {_LAT16} AS k_lat, {_LON16} AS k_lon, {_num('gt_accuracy', 'DOUBLE')} AS k_acc,
    (CASE WHEN {_num('collecttime')} = floor({_num('collecttime')}) THEN TRY_CAST({_num('collecttime')} AS BIGINT) END) AS k_time,
    {_num('gt_numsat', 'DOUBLE')} AS k_sat, {_num('airpress', 'DOUBLE')} AS k_press,
    (CASE WHEN {_num('wifiinfocnt')} = floor({_num('wifiinfocnt')}) THEN TRY_CAST({_num('wifiinfocnt')} AS INTEGER) END) AS k_cnt,
    (CASE WHEN {_num('in_out_none')} = floor({_num('in_out_none')}) THEN TRY_CAST({_num('in_out_none')} AS INTEGER) END) AS k_io,
    wificonnApMac AS k_mac
  FROM stationary),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY area_id ORDER BY
      k_lat NULLS FIRST, k_lon NULLS FIRST, k_acc NULLS FIRST, k_time NULLS FIRST,
      k_sat NULLS FIRST, k_press NULLS FIRST, k_cnt NULLS FIRST, k_io NULLS FIRST,
      k_mac COLLATE "binary" NULLS FIRST) AS tp_id
  FROM cast_obs),
points AS (
  SELECT area_id, CAST(tp_id AS INTEGER) AS tp_id, any_value(k_lat) AS gt_latitude,
    any_value(k_lon) AS gt_longitude, any_value(gt_accuracy) AS gt_accuracy,
    any_value(k_time) AS collecttime, any_value(gt_numsat) AS gt_numsat,
    any_value(airpress) AS airpress, any_value(wifiinfocnt) AS wifiinfocnt,
    min(in_out_none) AS in_out_none, min(wificonnssid) AS wificonnssid,
    any_value(k_mac) AS wificonnApMac, min(collecttype) AS collecttype, min(msmodel) AS msmodel,
    any_value(k_acc) AS k_acc, any_value(k_sat) AS k_sat, any_value(k_press) AS k_press,
    any_value(k_cnt) AS k_cnt, any_value(k_io) AS k_io
  FROM ranked GROUP BY area_id, tp_id),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY
      md5('42:' || area_id || ':' || CAST(tp_id AS VARCHAR)), tp_id) AS r,
    count(*) OVER (PARTITION BY area_id) AS n
  FROM points),
split_points AS (
  SELECT * EXCLUDE (r, n), CASE WHEN r / n >= 0.8 THEN 'validation' ELSE 'train' END AS split
  FROM ordered),
reindexed AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY area_id, split ORDER BY tp_id) AS INTEGER) AS new_tp_id
  FROM split_points),
ap_ids AS (
  SELECT area_id, apMACAddress,
    CAST(dense_rank() OVER (PARTITION BY area_id ORDER BY apMACAddress COLLATE "binary") AS INTEGER) AS ap_id,
    max(apSSID) OVER (PARTITION BY area_id, apMACAddress) AS apSSID,
    max(bandWidth) OVER (PARTITION BY area_id, apMACAddress) AS bandWidth
  FROM stationary),
ap_dict AS (SELECT DISTINCT area_id, ap_id, apMACAddress, apSSID, bandWidth FROM ap_ids),
rssi AS (
  SELECT r.area_id, p.split, p.new_tp_id, a.ap_id, r.apMACAddress, r.apSignalStrength
  FROM ranked r JOIN reindexed p ON r.area_id = p.area_id AND r.tp_id = p.tp_id
  JOIN ap_dict a ON r.area_id = a.area_id AND r.apMACAddress = a.apMACAddress)"""

_POINT_OUT = """area_id, tp_id, gt_latitude, gt_longitude, gt_accuracy, collecttime, gt_numsat,
    airpress, wifiinfocnt, in_out_none, wificonnssid, wificonnApMac, collecttype, msmodel"""

# --- queries ---------------------------------------------------------------------

DATE_WINDOW_FILTER = f"""
SELECT * FROM wifi_scans WHERE collect_dt BETWEEN {WINDOW_LO} AND {WINDOW_HI}"""

GT_QUALITY_FILTER = f"""
SELECT * FROM wifi_scans WHERE {_PASS}"""

GOOD_SCAN_BUILD = f"""WITH {_GOOD}
SELECT * EXCLUDE (rid) FROM good_id"""

REGION_BOX_JOIN = f"""WITH {_GOOD}, {_BOXES.format(box_filter='')}
SELECT {_AREA_COLS} FROM box_hits"""

REGION_POLYGON_JOIN = f"""WITH {_GOOD}, {_POLYGONS}
SELECT {_AREA_COLS} FROM poly_hits"""

AREA_SCAN_BUILD = f"""WITH {_AREA}
SELECT * FROM area_scans"""

WIFI_EXPLODE = f"""WITH {_AREA},
exploded AS (SELECT a.* EXCLUDE (gt_point, wifiinfo, w), w.apMACAddress, w.apSignalStrength,
    w.bandWidth, w.rtt, w.apSSID, w.channel
  FROM (SELECT *, unnest(wifiinfo) AS w FROM area_scans) a)
SELECT {_OBS_COLS} FROM exploded"""

SSID_BLOCKLIST_FILTER = f"""WITH {_OBS}
SELECT * FROM obs"""

AP_OBSERVATION_STATS = f"""WITH {_OBS}
SELECT area_id, apMACAddress, apSSID, count(*) AS total,
  list(struct_pack(lon := {_LON16}, lat := {_LAT16}) ORDER BY {_LON16}, {_LAT16}) AS positions
FROM obs GROUP BY area_id, apMACAddress, apSSID"""

AP_RECENCY_COUNTS = f"""WITH {_OBS}
SELECT area_id, apMACAddress, apSSID,
  count(*) FILTER (WHERE {WINDOW_HI} - collect_dt <= 5) AS n_recent,
  count(*) FILTER (WHERE NOT ({WINDOW_HI} - collect_dt <= 5)) AS n_older
FROM obs GROUP BY area_id, apMACAddress, apSSID"""

AP_CENTROID = f"""WITH {_STATS}
SELECT area_id, apMACAddress, apSSID, total, CAST(center_lon AS DOUBLE) AS center_lon,
  CAST(center_lat AS DOUBLE) AS center_lat FROM grp"""

AP_MIN_SUPPORT = f"""WITH {_STATS}
SELECT area_id, apMACAddress, apSSID, total FROM supported"""

AREA_AP_CATALOG = f"""WITH {_STATS}
SELECT area_id, apMACAddress, apSSID, total, CAST(center_lon AS DOUBLE) AS center_lon,
  CAST(center_lat AS DOUBLE) AS center_lat FROM supported"""

AP_OBSERVATION_BUILD = f"""WITH {_STATS}
SELECT * REPLACE (CAST(center_lon AS DOUBLE) AS center_lon, CAST(center_lat AS DOUBLE) AS center_lat)
FROM observations"""

AP_GRID_SPREAD = f"""WITH {_STATS}
SELECT apMACAddress, d_lat, d_lon, spread, spread > 1130 AS movable FROM spread_flag"""

STATIONARY_OBSERVATION_BUILD = f"""WITH {_STATS}
SELECT * REPLACE (CAST(center_lon AS DOUBLE) AS center_lon, CAST(center_lat AS DOUBLE) AS center_lat)
FROM stationary"""

AP_RSSI_PROFILE = f"""WITH {_STATS},
r AS (SELECT area_id, apMACAddress, {_int_text('apSignalStrength', 'INTEGER')} AS v FROM stationary)
SELECT area_id, apMACAddress, count(*) AS n_obs, count(v) AS n_rssi, min(v) AS min_rssi,
  max(v) AS max_rssi, avg(v) AS avg_rssi
FROM r GROUP BY area_id, apMACAddress"""

FEATURE_CAST = f"""WITH {_FEATURES}
SELECT {_OBS_COLS}, CAST(center_lon AS DOUBLE) AS center_lon, CAST(center_lat AS DOUBLE) AS center_lat
FROM cast_obs"""

SURVEY_POINT_ID = f"""WITH {_FEATURES}
SELECT area_id, tp_id, gt_latitude, gt_longitude, k_acc AS gt_accuracy, collecttime,
  k_sat AS gt_numsat, k_press AS airpress, k_cnt AS wifiinfocnt, k_io AS in_out_none, wificonnApMac
FROM points"""

AP_DENSE_ID = f"""WITH {_FEATURES}
SELECT area_id, apMACAddress, ap_id FROM ap_dict"""

AP_DICTIONARY = f"""WITH {_FEATURES}
SELECT area_id, ap_id, apMACAddress, apSSID, bandWidth FROM ap_dict"""

SURVEY_POINTS = f"""WITH {_FEATURES}
SELECT {_POINT_OUT} FROM points"""

TRAIN_VALIDATION_SPLIT = f"""WITH {_FEATURES}
SELECT area_id, tp_id, split FROM split_points"""

SPLIT_REINDEX = f"""WITH {_FEATURES}
SELECT area_id, tp_id, split, new_tp_id FROM reindexed"""

ORDERED_POINTS = f"""WITH {_FEATURES}
SELECT {_POINT_OUT}, new_tp_id FROM reindexed WHERE split = 'train' ORDER BY area_id, tp_id"""

RSSI_MATRIX = f"""WITH {_FEATURES}
SELECT area_id, split, new_tp_id, ap_id, apMACAddress, apSignalStrength FROM rssi"""

FINGERPRINT_DATASET = f"""WITH {_FEATURES}
SELECT split, area_id, new_tp_id, ap_id, apMACAddress, apSignalStrength FROM rssi"""

DATASET_SPLIT_SUMMARY = f"""WITH {_FEATURES},
pt AS (SELECT area_id, count(*) AS n_points, count(*) FILTER (WHERE split = 'train') AS n_train,
    count(*) FILTER (WHERE split = 'validation') AS n_validation FROM split_points GROUP BY area_id),
ap AS (SELECT area_id, count(*) AS n_aps FROM ap_dict GROUP BY area_id),
rs AS (SELECT area_id, count(*) FILTER (WHERE split = 'train') AS n_rssi_train,
    count(*) FILTER (WHERE split = 'validation') AS n_rssi_validation FROM rssi GROUP BY area_id)
SELECT pt.area_id, n_points, n_train, n_validation, coalesce(n_aps, 0) AS n_aps,
  coalesce(n_rssi_train, 0) AS n_rssi_train, coalesce(n_rssi_validation, 0) AS n_rssi_validation
FROM pt LEFT JOIN ap USING (area_id) LEFT JOIN rs USING (area_id)"""

REGION_ORIGIN = """
SELECT area_id, CAST(latitude_wifi_1 AS DOUBLE) / 1000000 AS min_latitude,
  CAST(longitude_wifi_1 AS DOUBLE) / 1000000 AS min_longitude
FROM area_boxes WHERE use_yn = 'Y'"""

REGION_CSV_READ = f"""
SELECT area_id,
  {_int_text(_trim('latitude_wifi_1'))} AS latitude_wifi_1, {_int_text(_trim('latitude_wifi_2'))} AS latitude_wifi_2,
  {_int_text(_trim('longitude_wifi_1'))} AS longitude_wifi_1, {_int_text(_trim('longitude_wifi_2'))} AS longitude_wifi_2,
  use_yn
FROM area_boxes"""

# --- partner feed ------------------------------------------------------------------

_PARTNER_WIFI = """coalesce(CAST(len(string_split(scanned_wifi_string, chr(9))) AS VARCHAR), '0') AS wifiinfocnt,
  coalesce(list_transform(
    list_filter(list_transform(string_split(scanned_wifi_string, chr(9)), lambda p: string_split(p, ',')), lambda a: len(a) = 4),
    lambda a: struct_pack(apMACAddress := a[1], apSignalStrength := a[3], bandWidth := NULL::VARCHAR,
                     rtt := NULL::VARCHAR, apSSID := a[2], channel := a[4])), []) AS wifiinfo"""

_PARTNER = f"""
partner AS (SELECT
    CASE WHEN regexp_full_match(substr(ts_local, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(substr(ts_local, 1, 10) AS DATE) END AS collect_dt,
    ts_local AS collecttime, device AS msmodel, '2' AS in_out_none, '60' AS collecttype,
    struct_pack(lon := {_num('lng', 'DECIMAL(16,12)')}, lat := {_num('lat', 'DECIMAL(16,12)')}) AS gt_point,
    lat AS gt_latitude, lng AS gt_longitude, {_PARTNER_WIFI}
  FROM partner_rows)"""

_UNION = f"""
win AS (SELECT * FROM wifi_scans WHERE collect_dt BETWEEN {WINDOW_LO} AND {WINDOW_HI}),
good AS (SELECT {_GOOD_COLS} FROM win WHERE {_PASS}), {_PARTNER},
good_id AS (SELECT *, row_number() OVER () AS rid FROM (SELECT * FROM good UNION ALL BY NAME SELECT * FROM partner))"""

PARTNER_WIFI = f"""
SELECT pid, ts_local, {_PARTNER_WIFI} FROM partner_rows"""

PARTNER_FEED_INGEST = f"""WITH {_PARTNER}
SELECT * FROM partner"""

SOURCE_UNION = f"""WITH {_UNION}
SELECT * EXCLUDE (rid) FROM good_id"""

PARTNER_AREA_SCAN_BUILD = f"""WITH {_UNION}, {_BOXES.format(box_filter="WHERE g.collecttype IN ('1','2','3','4','5','60')")},
{_POLYGONS}
SELECT {_AREA_COLS} FROM box_hits UNION ALL SELECT {_AREA_COLS} FROM poly_hits"""

ORACLES = {
    "date_window_filter": DATE_WINDOW_FILTER,
    "gt_quality_filter": GT_QUALITY_FILTER,
    "good_scan_build": GOOD_SCAN_BUILD,
    "region_box_join": REGION_BOX_JOIN,
    "region_polygon_join": REGION_POLYGON_JOIN,
    "area_scan_build": AREA_SCAN_BUILD,
    "wifi_explode": WIFI_EXPLODE,
    "ssid_blocklist_filter": SSID_BLOCKLIST_FILTER,
    "ap_observation_stats": AP_OBSERVATION_STATS,
    "ap_recency_counts": AP_RECENCY_COUNTS,
    "ap_centroid": AP_CENTROID,
    "ap_min_support": AP_MIN_SUPPORT,
    "area_ap_catalog": AREA_AP_CATALOG,
    "ap_observation_build": AP_OBSERVATION_BUILD,
    "ap_grid_spread": AP_GRID_SPREAD,
    "stationary_observation_build": STATIONARY_OBSERVATION_BUILD,
    "ap_rssi_profile": AP_RSSI_PROFILE,
    "feature_cast": FEATURE_CAST,
    "survey_point_id": SURVEY_POINT_ID,
    "ap_dense_id": AP_DENSE_ID,
    "ap_dictionary": AP_DICTIONARY,
    "survey_points": SURVEY_POINTS,
    "train_validation_split": TRAIN_VALIDATION_SPLIT,
    "split_reindex": SPLIT_REINDEX,
    "ordered_points": ORDERED_POINTS,
    "rssi_matrix": RSSI_MATRIX,
    "fingerprint_dataset": FINGERPRINT_DATASET,
    "dataset_split_summary": DATASET_SPLIT_SUMMARY,
    "region_origin": REGION_ORIGIN,
    "region_csv_read": REGION_CSV_READ,
    "partner_wifi": PARTNER_WIFI,
    "partner_feed_ingest": PARTNER_FEED_INGEST,
    "source_union": SOURCE_UNION,
    "partner_area_scan_build": PARTNER_AREA_SCAN_BUILD,
}
