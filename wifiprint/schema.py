"""Column lists and Spark types of the scan table and its stage tables.

The raw client feed carries 55 fixed header tokens followed by count-prefixed
groups.  The same field lists drive both the decoder (token positions) and the
declared ``StructType`` of the stored scan table, so the two cannot drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header tokens 0..54 of a client-feed line, in token order.
HEADER_FIELDS = [
    "idcsstoretime", "android_id", "protocolversion", "clientversion", "msmodel",
    "servuc_id", "mcc", "nettype", "appid", "collecttype", "groupid", "in_out_none",
    "provider", "collecttime",
    "gt_latitude", "gt_longitude", "gt_accuracy", "gt_velocity", "gt_time_stamp",
    "gt_dop", "gt_hepe", "gt_numsat", "gt_fixtype", "gt_building", "gt_floor", "gt_poi",
    "gps_latitude", "gps_longitude", "gps_accuracy", "gps_velocity", "gps_time_stamp",
    "gps_dop", "gps_hepe", "numgps",
    "fused_latitude", "fused_longitude", "fused_accuracy", "fused_time_stamp",
    "hps_latitude", "hps_longitude", "hps_accuracy", "hps_time_stamp", "hps_fixtype",
    "hps_building", "hps_floor", "hps_poi",
    "airpress", "detectedactivity", "wificonnflag", "wificonnssid", "wificonnApMac",
    "whficonnCh", "wificonnrssi", "wificonnlinkspeed", "wifiinfocnt",
]
assert len(HEADER_FIELDS) == 55

# The 48 fields that follow a cell block's flag when the flag is '1'
# (spellings are those of the stored table, including "s3_baemid").
CELL_FIELDS = [
    "mcc", "mnc", "nettype", "ci", "beamid", "ta", "pci", "tac", "rsrp", "rsrq",
    "nr_arfn_downlink", "nr_earfcn_uplink", "band", "bandwidth", "rssi", "tx_power",
    "sinr", "ri", "rrc", "ip", "cqi", "ca",
    "s_pci", "s_freq", "s_bandwidth", "s_rsrp", "s_rsrq", "s_sinr", "s_beamid", "s_ta",
    "s2_ca", "s2_pci", "s2_freq", "s2_bandwidth", "s2_rsrp", "s2_rsrq", "s2_sinr",
    "s2_beamid", "s2_ta",
    "s3_ca", "s3_pci", "s3_freq", "s3_bandwidth", "s3_rsrp", "s3_rsrq", "s3_sinr",
    "s3_baemid", "s3_ta",
]
assert len(CELL_FIELDS) == 48

# Protocol-258 extension: ten scalar fields, then the pressure-series flag.
EXTENSION_FIELDS = [
    "app_action_type", "illuminance", "bld_name", "bld_height", "bld_ground_floor",
    "bld_basement_floor", "bld_area", "pressurefloor", "devorientationinfo",
    "pdr_gt_fail_reason",
]

WIFI_FIELDS = ["apMACAddress", "apSignalStrength", "bandWidth", "rtt", "apSSID", "channel"]
BT_FIELDS = ["btMACAddress", "btSignalStrength", "btDeviceName"]
MAG_FIELDS = ["magX", "magY", "magZ"]
CELL_REF_FIELDS = ["beamid", "pci", "rsrp", "rsrq", "freq", "sinr"]
PRESSURE_FIELDS = ["timestamp", "indoor_airpress"]


def _struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


WIFI_STRUCT = _struct(WIFI_FIELDS)
BT_STRUCT = _struct(BT_FIELDS)
MAG_STRUCT = _struct(MAG_FIELDS)
CELL_REF_STRUCT = _struct(CELL_REF_FIELDS)
PRESSURE_STRUCT = _struct(PRESSURE_FIELDS)

WIFI_ARRAY = T.ArrayType(WIFI_STRUCT)
BT_ARRAY = T.ArrayType(BT_STRUCT)
MAG_ARRAY = T.ArrayType(MAG_STRUCT)
CELL_REF_ARRAY = T.ArrayType(CELL_REF_STRUCT)
PRESSURE_ARRAY = T.ArrayType(PRESSURE_STRUCT)

POINT_TYPE = T.StructType([
    T.StructField("lon", T.DecimalType(16, 12)),
    T.StructField("lat", T.DecimalType(16, 12)),
])


def cell_columns(prefix: str) -> list[tuple[str, T.DataType]]:
    """Columns of one cell block with its prefix (``cell_`` or ``cell2_``)."""
    cols = [(f"{prefix}infoFlag", T.StringType())]
    cols += [(f"{prefix}{f}", T.StringType()) for f in CELL_FIELDS]
    cols += [(f"{prefix}MrleCnt", T.StringType()), (f"{prefix}ref_info", CELL_REF_ARRAY)]
    return cols


def _scan_columns() -> list[tuple[str, T.DataType]]:
    cols: list[tuple[str, T.DataType]] = [("collect_dt", T.DateType())]
    cols += [(f, T.StringType()) for f in HEADER_FIELDS]
    cols += [
        ("wifiinfo", WIFI_ARRAY),
        ("btinfocnt", T.StringType()),
        ("bt_info", BT_ARRAY),
        ("magneticDataCnt", T.LongType()),
        ("magnetic_info", MAG_ARRAY),
    ]
    cols += cell_columns("cell_")
    cols += cell_columns("cell2_")
    cols += [(f, T.StringType()) for f in EXTENSION_FIELDS]
    cols += [
        ("airpressinfoflag", T.StringType()),
        ("delta", T.StringType()),
        ("airpressdatacnt", T.StringType()),
        ("airpress_data", PRESSURE_ARRAY),
    ]
    return cols


SCAN_COLUMNS = _scan_columns()
assert len(SCAN_COLUMNS) == 177
SCAN_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SCAN_COLUMNS])
SCAN_TYPES = dict(SCAN_COLUMNS)

# The columns of the delivered scan table that downstream stages rely on
# (an older, narrower generation of the schema; 58 columns).
STORED_SCAN_FIELDS = [
    "collect_dt", "collecttype", "idcsstoretime", "android_id", "protocolversion",
    "msmodel", "servuc_id", "mcc", "nettype", "appid", "in_out_none", "provider",
    "collecttime", "gt_latitude", "gt_longitude", "gt_accuracy", "gt_velocity",
    "gt_time_stamp", "gt_dop", "gt_hepe", "gt_numsat", "gt_fixtype", "gps_latitude",
    "gps_longitude", "gps_accuracy", "gps_velocity", "gps_dop", "gps_hepe", "numgps",
    "fused_latitude", "fused_longitude", "fused_accuracy", "hps_latitude",
    "hps_longitude", "hps_accuracy", "airpress", "detectedactivity", "wificonnflag",
    "wificonnssid", "wificonnApMac", "whficonnCh", "wificonnrssi", "wificonnlinkspeed",
    "wifiinfocnt", "wifiinfo", "btinfocnt", "bt_info", "magneticDataCnt",
    "magnetic_info", "cell_infoFlag", "cell_mnc", "cell_nettype", "cell_ci", "cell_pci",
    "cell_tac", "cell_rsrp", "cell_rsrq", "cell_ref_info",
]
assert len(STORED_SCAN_FIELDS) == 58
STORED_SCAN_SCHEMA = T.StructType(
    [T.StructField(n, SCAN_TYPES[n]) for n in STORED_SCAN_FIELDS]
)

# Stage 1 output: scans that passed the window and quality filters.
GOOD_SCAN_FIELDS = [
    "collect_dt", "collecttime", "android_id", "msmodel", "in_out_none", "collecttype",
    "provider", "gt_point", "gt_latitude", "gt_longitude", "fused_latitude",
    "fused_longitude", "hps_latitude", "hps_longitude", "gps_latitude", "gps_longitude",
    "gps_accuracy", "gps_velocity", "gps_dop", "gps_hepe", "numgps", "fused_accuracy",
    "hps_accuracy", "gt_accuracy", "gt_velocity", "gt_dop", "gt_hepe", "gt_numsat",
    "airpress", "wificonnssid", "wificonnApMac", "wifiinfocnt", "wifiinfo",
]

# Stage 2 output: one row per scan and matching area.
AREA_SCAN_FIELDS = [
    "collect_dt", "collecttime", "android_id", "msmodel", "in_out_none", "collecttype",
    "provider", "gt_point", "gt_latitude", "gt_longitude", "gt_accuracy", "gt_dop",
    "gt_hepe", "gt_numsat", "area_id", "airpress", "wificonnssid", "wificonnApMac",
    "wifiinfocnt", "wifiinfo",
]

# Stage 3 rows before the centre is attached: area-scan context plus one AP.
OBSERVATION_FIELDS = [
    f for f in AREA_SCAN_FIELDS if f not in ("gt_point", "wifiinfo")
] + WIFI_FIELDS

LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
