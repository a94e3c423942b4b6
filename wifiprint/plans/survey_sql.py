"""Reference SQL (DuckDB dialect) for queries on surveys, written independently of the Spark plans."""

from __future__ import annotations

from wifiprint.plans.build_sql import _AREA, _BOXES, _FEATURES, _GOOD, _LAT16, _LON16, _OBS, _STATS, _TYPES_DEFAULT, _UNION, WINDOW_HI, WINDOW_LO, _num

_ALL_DAYS = _OBS.replace(f"SELECT * FROM wifi_scans WHERE collect_dt BETWEEN {WINDOW_LO} AND {WINDOW_HI}", "SELECT * FROM wifi_scans")

AP_DAILY_STATISTICS = f"""WITH {_ALL_DAYS}
SELECT collect_dt, area_id, apMACAddress, apSSID, count(*) AS n_obs,
  sum({_LAT16}) AS sum_lat, sum({_LON16}) AS sum_lon, min({_LAT16}) AS min_lat, max({_LAT16}) AS max_lat,
  min({_LON16}) AS min_lon, max({_LON16}) AS max_lon
FROM obs GROUP BY collect_dt, area_id, apMACAddress, apSSID"""


def _cell(micro: str) -> str:
    return f"CAST(trunc({micro} / 200) AS BIGINT) * 200"


AREA_SURVEY_MAP = f"""WITH {_GOOD}, {_BOXES.format(box_filter=_TYPES_DEFAULT)},
active AS (SELECT b.* FROM boxes b JOIN area_boxes a USING (area_id) WHERE a.use_yn = 'Y' AND lat1 <= lat2 AND lon1 <= lon2),
lats AS (SELECT area_id, lon1, lon2, unnest(generate_series({_cell('lat1')}, {_cell('lat2')}, 200)) AS cell_lat FROM active),
cells AS (SELECT area_id, cell_lat, unnest(generate_series({_cell('lon1')}, {_cell('lon2')}, 200)) AS cell_lon FROM lats),
seen AS (
  SELECT area_id, {_cell('trunc(CAST(gt_point.lat AS DECIMAL(38,12)) * 1000000)')} AS cell_lat,
    {_cell('trunc(CAST(gt_point.lon AS DECIMAL(38,12)) * 1000000)')} AS cell_lon, count(*) AS n, max(collect_dt) AS last_dt
  FROM box_hits GROUP BY ALL)
SELECT area_id, cell_lat, cell_lon, coalesce(n, 0) AS n_scans, last_dt FROM cells LEFT JOIN seen USING (area_id, cell_lat, cell_lon)"""

SURVEY_POINT_OUTLIERS = f"""WITH {_FEATURES},
heard AS (SELECT * FROM ranked WHERE apMACAddress IS NOT NULL),
centres AS (SELECT area_id, apMACAddress, avg(k_lat) AS lat, avg(k_lon) AS lon FROM heard GROUP BY ALL),
expected AS (
  SELECT area_id, tp_id, count(*) AS n_aps, radians(median(CAST(lat AS DOUBLE))) AS lat, radians(median(CAST(lon AS DOUBLE))) AS lon
  FROM (SELECT DISTINCT area_id, tp_id, apMACAddress FROM heard) JOIN centres USING (area_id, apMACAddress) GROUP BY ALL),
placed AS (
  SELECT p.area_id, p.tp_id, coalesce(n_aps, 0) AS n_aps, radians(CAST(gt_latitude AS DOUBLE)) AS y, radians(CAST(gt_longitude AS DOUBLE)) AS x, lat, lon
  FROM points p LEFT JOIN expected e ON p.area_id = e.area_id AND p.tp_id = e.tp_id),
away AS (
  SELECT area_id, tp_id, n_aps,
    CAST(floor(2 * 6371008.8 * asin(sqrt(sin((lat - y) / 2) ^ 2 + cos(y) * cos(lat) * sin((lon - x) / 2) ^ 2))) AS BIGINT) AS off_m
  FROM placed),
quartiles AS (SELECT area_id, quantile_cont(off_m, 0.25) AS q1, quantile_cont(off_m, 0.75) AS q3 FROM away GROUP BY area_id)
SELECT area_id, tp_id, n_aps, off_m, off_m > q3 + 1.5 * (q3 - q1) AS suspect FROM away JOIN quartiles USING (area_id)"""

_PRESETS = {
    "client_tagged": "'1','2','3','4','5','50'", "client_partner": "'1','2','3','4','5','60'", "partner": "'60'", "tagged": "'50'",
}


def _preset(name: str, types: str) -> str:
    """What one choice of feeds gives; the partner feed joins the good scans before areas are assigned."""
    stages = _STATS.replace(_GOOD, _UNION).replace(_TYPES_DEFAULT, f"WHERE g.collecttype IN ({types})")
    return f"""SELECT * FROM (WITH {stages},
kept AS (SELECT area_id, count(*) AS n_obs, count(DISTINCT apMACAddress) AS n_aps FROM stationary GROUP BY area_id)
SELECT '{name}' AS preset, area_id, n_scans, coalesce(n_obs, 0) AS n_obs, coalesce(n_aps, 0) AS n_aps
FROM (SELECT area_id, count(*) AS n_scans FROM area_scans GROUP BY area_id) LEFT JOIN kept USING (area_id))"""


FEED_DATASET_COMPARISON = " UNION ALL ".join(_preset(*p) for p in _PRESETS.items())

_LAT, _LON = _num("gt_latitude", "DOUBLE"), _num("gt_longitude", "DOUBLE")
_USABLE = f"{_LAT} <> 0 AND {_LON} <> 0 AND {_LAT} BETWEEN -90 AND 90 AND {_LON} BETWEEN -180 AND 180"

DEVICE_TRIP_REPORT = f"""WITH fixes AS (
  SELECT android_id, CAST(collecttime[1:10] AS BIGINT) AS s, {_LAT} AS lat, {_LON} AS lon FROM wifi_scans
  WHERE regexp_full_match(collecttime, '[0-9]{{10}}|[0-9]{{13}}') AND {_USABLE}),
steps AS (
  SELECT *, s - lag(s) OVER w AS gap, radians(lat) AS y, radians(lon) AS x, radians(lag(lat) OVER w) AS py, radians(lag(lon) OVER w) AS px,
    row_number() OVER w AS place
  FROM fixes WINDOW w AS (PARTITION BY android_id ORDER BY s, lat, lon)),
marked AS (
  SELECT android_id, s, gap, place, coalesce(gap <= 1800, false) AS follows,
    2 * 6371008.8 * asin(sqrt(sin((y - py) / 2) ^ 2 + cos(y) * cos(py) * sin((x - px) / 2) ^ 2)) AS step
  FROM steps),
trips AS (SELECT *, count(*) FILTER (NOT follows) OVER (PARTITION BY android_id ORDER BY place) AS trip FROM marked)
SELECT android_id, min(s) AS start_s, max(s) AS end_s, count(*) AS n_scans,
  sum(CASE WHEN follows THEN step ELSE 0 END) AS length_m, count(*) FILTER (follows AND step > 100 * greatest(gap, 1)) AS n_jumps
FROM trips GROUP BY android_id, trip"""


def _far(part: str) -> str:
    """Whether the positions of some rows are too far apart for one place."""
    snapped = (f"trunc(trunc(CAST({c} AS DECIMAL(38,12)) * 1000000) / 200) * 200" for c in (_LAT16, _LON16))
    ranges = (f"(max({c}) FILTER ({part}) - min({c}) FILTER ({part})) ^ 2" for c in snapped)
    return f"trunc(sqrt({' + '.join(ranges)}) / 10) > 1130"


AP_RELOCATION_REPORT = f"""WITH {_STATS},
moving AS (SELECT * FROM observations WHERE apMACAddress IN (SELECT apMACAddress FROM spread_flag WHERE spread > 1130)),
days AS (SELECT DISTINCT apMACAddress, collect_dt AS d FROM moving),
splits AS (
  SELECT apMACAddress, d, count(*) FILTER (collect_dt >= d) AS n FROM moving JOIN days USING (apMACAddress) GROUP BY apMACAddress, d
  HAVING bool_or(collect_dt < d) AND NOT {_far('collect_dt < d')} AND NOT {_far('collect_dt >= d')})
SELECT m.apMACAddress, n_obs, d AS moved_dt, n AS n_after
FROM (SELECT apMACAddress, count(*) AS n_obs FROM moving GROUP BY apMACAddress) m
LEFT JOIN (SELECT apMACAddress, min(d) AS d, min_by(n, d) AS n FROM splits GROUP BY apMACAddress) s USING (apMACAddress)"""

NEW_AREA_PROPOSAL = f"""WITH RECURSIVE {_AREA},
free AS (
  SELECT android_id, CAST(floor(gt_point.lat * 1000) AS BIGINT) AS y, CAST(floor(gt_point.lon * 1000) AS BIGINT) AS x
  FROM good_id WHERE {_USABLE} AND rid NOT IN (SELECT rid FROM box_hits UNION ALL SELECT rid FROM poly_hits)),
dense AS (SELECT y, x, count(*) AS n FROM free GROUP BY y, x HAVING count(*) >= 5),
reach(y, x, b, a) AS (
  SELECT y, x, y, x FROM dense UNION
  SELECT r.y, r.x, d.y, d.x FROM reach r JOIN dense d ON abs(d.y - r.b) <= 1 AND abs(d.x - r.a) <= 1),
named AS (SELECT y, x, min((b, a)) AS g FROM reach GROUP BY y, x),
people AS (SELECT g, count(*) AS n_scans, count(DISTINCT android_id) AS n_devices FROM free JOIN named USING (y, x) GROUP BY g)
SELECT min_by(y, (y, x)) AS cell_lat, min_by(x, (y, x)) AS cell_lon, min(y) * 1000 AS lat_1, (max(y) + 1) * 1000 AS lat_2,
  min(x) * 1000 AS lon_1, (max(x) + 1) * 1000 AS lon_2, count(*) AS n_cells, any_value(n_scans) AS n_scans, any_value(n_devices) AS n_devices
FROM named JOIN people USING (g) GROUP BY g"""

ORACLES = {
}
