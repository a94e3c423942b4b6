"""Reference SQL (DuckDB dialect) for the monitoring and upkeep queries.

Each constant states, over the input tables registered as views under their
own names, what the query of the same name in ``monitor_queries`` returns
with its default parameters.  Approximate reports and the text export have no
constant here; their tests check the stated error bounds and the round trip.
"""

from __future__ import annotations

from wifiprint.plans.build_sql import _AREA, _PASS, WINDOW_HI, WINDOW_LO, _num

_BAD = "(NOT coalesce(regexp_full_match(regexp_replace({c}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'), false) OR coalesce({n} = 0, false))"


def _bad(c: str) -> str:
    return _BAD.format(c=c, n=_num(c))


DAILY_INGEST_SUMMARY = f"""
SELECT collect_dt, collecttype, count(*) AS n_rows, count(DISTINCT android_id) AS n_devices,
  coalesce(sum(len(wifiinfo)), 0) AS n_wifi_entries,
  count(*) FILTER (WHERE {_bad('gt_latitude')} OR {_bad('gt_longitude')}) AS n_bad_position
FROM wifi_scans GROUP BY collect_dt, collecttype"""

AREA_COVERAGE_DAILY = f"""WITH {_AREA},
scan_rows AS (SELECT area_id, collect_dt, count(*) AS n_scans, count(DISTINCT android_id) AS n_devices
  FROM area_scans GROUP BY area_id, collect_dt),
ap_rows AS (SELECT area_id, collect_dt, count(DISTINCT w.apMACAddress) AS n_aps
  FROM (SELECT area_id, collect_dt, unnest(wifiinfo) AS w FROM area_scans) GROUP BY area_id, collect_dt)
SELECT s.area_id, s.collect_dt, s.n_scans, s.n_devices, coalesce(a.n_aps, 0) AS n_aps
FROM scan_rows s LEFT JOIN ap_rows a USING (area_id, collect_dt)"""

DEVICE_CONTRIBUTION = f"""
SELECT android_id, count(*) AS n_scans, count(*) FILTER (WHERE {_PASS}) AS n_good,
  count(DISTINCT collect_dt) AS n_days, min(collect_dt) AS first_dt, max(collect_dt) AS last_dt,
  count(DISTINCT msmodel) AS n_models
FROM wifi_scans GROUP BY android_id"""

QUALITY_BRANCH_BREAKDOWN = f"""
SELECT collecttype, in_out_none, count(*) AS n_scans, count(*) FILTER (WHERE {_PASS}) AS n_pass,
  count(*) FILTER (WHERE NOT coalesce({_num('wifiinfocnt')} > 2, false)) AS n_few_aps,
  count(*) FILTER (WHERE {_num('gt_accuracy')} IS NULL) AS n_no_accuracy
FROM wifi_scans WHERE collect_dt BETWEEN {WINDOW_LO} AND {WINDOW_HI}
GROUP BY collecttype, in_out_none"""

LATE_SCAN_REPORT = """
WITH t AS (
  SELECT CAST(timezone('Asia/Seoul', to_timestamp(CAST(collecttime AS BIGINT))) AS DATE) AS collect_day,
    CAST(idcsstoretime AS BIGINT) - CAST(collecttime AS BIGINT) AS lag, collect_dt
  FROM wifi_scans
  WHERE regexp_full_match(collecttime, '[0-9]{10}') AND regexp_full_match(idcsstoretime, '[0-9]{10}'))
SELECT collect_day, count(*) AS n_scans, count(*) FILTER (WHERE lag > 3600) AS n_late_hour,
  count(*) FILTER (WHERE lag > 86400) AS n_late_day, max(lag) AS max_lag_s,
  count(*) FILTER (WHERE collect_dt - collect_day > 2) AS n_after_window
FROM t GROUP BY collect_day"""

CELL_ID_ENRICH = """
WITH c AS (SELECT android_id, idcsstoretime, cell_nettype, cell_ci,
    CASE WHEN regexp_full_match(cell_ci, '[0-9]+') THEN TRY_CAST(cell_ci AS BIGINT) END AS ci
  FROM wifi_scans)
SELECT android_id, idcsstoretime, cell_nettype, cell_ci,
  CASE WHEN ci IS NULL THEN NULL WHEN cell_ci IS NOT NULL AND cell_nettype = 'LTE' THEN ci // 256
       WHEN cell_nettype = 'NR' THEN ci // 16384 END AS station,
  CASE WHEN ci IS NULL THEN NULL WHEN cell_nettype = 'LTE' THEN (ci % 256) // 4
       WHEN cell_nettype = 'NR' THEN ci % 16384 END AS sector,
  CASE WHEN ci IS NULL THEN NULL WHEN cell_nettype = 'LTE' THEN 256 * (ci // 256) + 4 * ((ci % 256) // 4) + 3
       WHEN cell_nettype = 'NR' THEN 16384 * (ci // 16384) + ci % 16384 END AS recomposed
FROM c"""

SCAN_DEDUP = """
SELECT DISTINCT * FROM wifi_scans"""

SCAN_TABLE_COMPACT = """
SELECT * FROM wifi_scans"""

QUALITY_LIMIT_DERIVATION = f"""
WITH v AS (
  SELECT CASE WHEN {_num('collecttype')} = 50 THEN 'tagged' ELSE in_out_none END AS context,
    unnest(['gt_accuracy', 'gt_dop', 'gt_numsat']) AS measure,
    unnest([{_num('gt_accuracy')}, {_num('gt_dop')}, {_num('gt_numsat')}])::DOUBLE AS value
  FROM wifi_scans WHERE collect_dt BETWEEN {WINDOW_LO} AND {WINDOW_HI}),
q AS (SELECT context, measure, count(*) AS n_values, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM v WHERE value IS NOT NULL GROUP BY context, measure)
SELECT *, CASE measure WHEN 'gt_numsat' THEN q1 - 1.5 * (q3 - q1) ELSE q3 + 1.5 * (q3 - q1) END AS limit_value FROM q"""

ORACLES = {
    "daily_ingest_summary": DAILY_INGEST_SUMMARY,
    "area_coverage_daily": AREA_COVERAGE_DAILY,
    "device_contribution": DEVICE_CONTRIBUTION,
    "quality_branch_breakdown": QUALITY_BRANCH_BREAKDOWN,
    "late_scan_report": LATE_SCAN_REPORT,
    "cell_id_enrich": CELL_ID_ENRICH,
    "quality_limit_derivation": QUALITY_LIMIT_DERIVATION,
    "scan_dedup": SCAN_DEDUP,
    "scan_table_compact": SCAN_TABLE_COMPACT,
}
