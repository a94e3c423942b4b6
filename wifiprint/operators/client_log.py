"""Decoding the pipe-delimited client feed, one scan per line.

A line is 55 fixed header tokens followed by count-prefixed groups whose
positions depend on earlier counts: Wi-Fi (6 tokens per AP), Bluetooth (3),
magnetometer (3), the serving cell block, an optional second cell block and,
for protocol 258, an extension with an optional pressure series.

Every offset is computed from the previous ones inside one bound expression
per line (see :func:`bound_struct`), and every group is built with ``transform`` over a counted
array, so decoding is a plain projection: it runs in the JVM, splits with the
input files and never shuffles.  Counts are clamped to the token count before
an array is built from them, so a corrupt count cannot allocate a huge array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifiprint.config import DEFAULT_ZONE
from wifiprint.functions.numbers import INTEGER_PATTERN
from wifiprint.functions.text import valid_mac
from wifiprint.functions.times import local_date_of_epoch
from wifiprint.schema import (
    BT_FIELDS,
    CELL_FIELDS,
    CELL_REF_FIELDS,
    EXTENSION_FIELDS,
    HEADER_FIELDS,
    MAG_FIELDS,
    PRESSURE_FIELDS,
    SCAN_COLUMNS,
    WIFI_FIELDS,
)

_OUTER_WS = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"
REASONS = ("short_line", "bad_wifi_count", "bad_mac", "parse_error")


def _tok(i: Column | int) -> Column:
    return F.get(F.col("tokens"), i if isinstance(i, Column) else F.lit(i))


def _int(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def tokens_of(line: Column, ascii_only: bool = False) -> Column:
    """The line trimmed of outer white space (and, with ``ascii_only``, stripped
    of '"' and non-ASCII characters) split at every '|', empty tokens kept."""
    text = F.regexp_replace(line, _OUTER_WS, "")
    if ascii_only:
        text = F.regexp_replace(text, r'["]|[^\x00-\x7F]', "")
    return F.split(text, r"\|", -1)


def log_tokenize(lines: DataFrame, ascii_only: bool = False) -> DataFrame:
    """Adds ``tokens`` and ``n_tokens`` (see :func:`tokens_of`)."""
    return lines.withColumn("tokens", tokens_of(F.col("line"), ascii_only)).withColumn(
        "n_tokens", F.size("tokens")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v`` bound to ``value``: the value is computed once per
    row and ``body`` refers to it by a lambda variable, so the expression does
    not grow when ``v`` is used many times."""
    return F.get(F.transform(F.array(value), body), 0)


Step = tuple[str, Callable[[dict[str, Column]], Column]]


def bound_struct(levels: list[list[Step]], outer: dict[str, Column] | None = None) -> Column:
    """A struct of named values computed in levels, each level from the earlier ones.

    Offsets of a line depend on each other in a chain; written as successive
    projections, the optimizer would inline every earlier offset into each
    later use and the plan would grow exponentially.  Each level is bound once
    with :func:`let`, so later levels refer to its values by lambda variables.
    Within a level a value may use the level's earlier values, which are
    inlined; levels are kept few because the analyzer's cost grows with the
    nesting depth of lambdas.  ``outer`` values (already bound) are added to
    the struct as they are.
    """
    names = [name for level in levels for name, _ in level]
    extra = outer or {}

    def build(i: int, env: dict[str, Column]) -> Column:
        if i == len(levels):
            return F.struct(*[v.alias(k) for k, v in extra.items()], *[env[name].alias(name) for name in names])
        local = dict(env)
        for name, fn in levels[i]:
            local[name] = fn(local)
        level = F.struct(*[local[name].alias(name) for name, _ in levels[i]])
        return let(level, lambda v: build(i + 1, {**env, **{n: v.getField(n) for n, _ in levels[i]}}))

    return build(0, {})


def _tok_of(tokens: Column):
    return lambda i: F.get(tokens, i if isinstance(i, Column) else F.lit(i))


def _clamp_to(count: Column, n: Column) -> Column:
    # Negative counts act as 0; a count is never larger than the line.
    return F.least(F.greatest(F.coalesce(count, F.lit(0)), F.lit(0)), n.cast("long")).cast("int")


def _layout_steps(tokens: Column, n: Column) -> list[list[Step]]:
    """Offsets, counts and flags of every section, then the reject reason."""
    tok = _tok_of(tokens)

    def after_cell(flag: str, start: str, count: str):
        return lambda e: F.when(e[flag] == "1", e[start] + 50 + e[count] * 6).otherwise(e[start] + 1)

    def macs_bad(e):
        macs = F.transform(F.array_repeat(F.lit(0), e["wifi_n"]), lambda _, i: tok(i * 6 + 55))
        return F.exists(macs, lambda m: ~F.coalesce(valid_mac(m), F.lit(False)))

    def parse_error(e):
        f1_on = e["cell_flag"] == "1"
        f2_on = F.coalesce(e["cell2_flag"] == "1", F.lit(False))
        p_on = e["is258"] & F.coalesce(e["press_flag"] != "0", F.lit(False))
        return (
            _int(tok(0)).isNull()
            | e["bt_n_raw"].isNull()
            | e["mag_n_raw"].isNull()
            | e["cell_flag"].isNull()
            | (f1_on & (e["ref_n_raw"].isNull() | (n < e["cell_at"] + 50 + e["ref_n"] * 6)))
            | (e["cell2_flag"].isNull() & e["is258"])
            | (f2_on & (e["ref2_n_raw"].isNull() | (n < e["cell2_at"] + 50 + e["ref2_n"] * 6)))
            | (e["is258"] & (n < e["ext_at"] + 11))
            | (p_on & ((n < e["ext_at"] + 13) | e["press_n_raw"].isNull() | (n < e["ext_at"] + 13 + e["press_n"] * 2)))
        )

    def reason(e):
        return (
            F.when(n < 56, "short_line")
            .when(~e["wifi_ok"], "bad_wifi_count")
            .when(macs_bad(e), "bad_mac")
            .when(F.coalesce(parse_error(e), F.lit(True)), "parse_error")
        )

    return [
        [("wifi_n_raw", lambda e: _int(tok(54)))],
        [
            ("wifi_ok", lambda e: F.coalesce(
                e["wifi_n_raw"].isNotNull() & (e["wifi_n_raw"] >= 0) & (e["wifi_n_raw"] <= F.floor((n - 55) / 6)),
                F.lit(False),
            )),
            ("wifi_n", lambda e: F.when(e["wifi_ok"], e["wifi_n_raw"].cast("int")).otherwise(0)),
            ("bt_at", lambda e: F.lit(55) + e["wifi_n"] * 6),
            ("bt_n_raw", lambda e: _int(tok(e["bt_at"]))),
        ], [
            ("bt_n", lambda e: _clamp_to(e["bt_n_raw"], n)),
            ("mag_at", lambda e: e["bt_at"] + 1 + e["bt_n"] * 3),
            ("mag_n_raw", lambda e: _int(tok(e["mag_at"]))),
        ], [
            ("mag_n", lambda e: _clamp_to(e["mag_n_raw"], n)),
            ("cell_at", lambda e: e["mag_at"] + 1 + e["mag_n"] * 3),
            ("cell_flag", lambda e: tok(e["cell_at"])),
            ("ref_n_raw", lambda e: F.when(e["cell_flag"] == "1", _int(tok(e["cell_at"] + 49)))),
        ], [
            ("ref_n", lambda e: _clamp_to(e["ref_n_raw"], n)),
            ("cell2_at", after_cell("cell_flag", "cell_at", "ref_n")),
            ("cell2_flag", lambda e: tok(e["cell2_at"])),
            ("is258", lambda e: F.coalesce(tok(2) == "258", F.lit(False))),
            ("ref2_n_raw", lambda e: F.when(e["cell2_flag"] == "1", _int(tok(e["cell2_at"] + 49)))),
        ], [
            ("ref2_n", lambda e: _clamp_to(e["ref2_n_raw"], n)),
            ("ext_at", after_cell("cell2_flag", "cell2_at", "ref2_n")),
            ("press_flag", lambda e: F.when(e["is258"], tok(e["ext_at"] + 10))),
            ("press_n_raw", lambda e: F.when(
                e["is258"] & (e["press_flag"] != "0"),
                F.when(tok(e["ext_at"] + 12) == "", F.lit(0).cast("long")).otherwise(_int(tok(e["ext_at"] + 12))),
            )),
            ("press_n", lambda e: _clamp_to(e["press_n_raw"], n)),
        ],
        [("reason", reason)],
    ]


def validated(lines: DataFrame, ascii_only: bool = False) -> DataFrame:
    """Lines with ``tokens``, ``n_tokens``, the offsets and counts of every
    section and ``reason``: the first failing check, or NULL for a valid line.

    The tokens are bound inside the same expression as the layout, so a filter
    on ``reason`` that Spark pushes towards the scan still splits each line
    once instead of once per token it reads.
    """
    names = [name for level in _layout_steps(F.col("tokens"), F.col("n_tokens")) for name, _ in level]
    layout = let(
        tokens_of(F.col("line"), ascii_only),
        lambda t: let(F.size(t), lambda n: bound_struct(_layout_steps(t, n), {"tokens": t, "n_tokens": n})),
    )
    return lines.withColumn("_L", layout).select(
        *lines.columns, *[F.col(f"_L.{c}").alias(c) for c in ["tokens", "n_tokens", *names]]
    )


def log_validate(lines: DataFrame, ascii_only: bool = False) -> DataFrame:
    return validated(lines, ascii_only).select("file_path", "line_no", "reason")


def _group(count: Column, start: Column, names: list[str]) -> Column:
    width = len(names)
    return F.transform(
        F.array_repeat(F.lit(0), count),
        lambda _, i: F.struct(*[_tok(start + i * width + k).alias(nm) for k, nm in enumerate(names)]),
    )


def _cell_block(prefix: str, flag: Column, start: Column, count: Column, present: Column) -> dict[str, Column]:
    on = flag == "1"
    cols = {f"{prefix}infoFlag": F.when(present, flag)}
    for k, name in enumerate(CELL_FIELDS):
        cols[f"{prefix}{name}"] = F.when(on, _tok(start + 1 + k))
    cols[f"{prefix}MrleCnt"] = F.when(on, _tok(start + 49))
    cols[f"{prefix}ref_info"] = F.when(on, _group(count, start + 50, CELL_REF_FIELDS))
    return cols


def decoded_columns(zone: str = DEFAULT_ZONE) -> dict[str, Column]:
    """Every scan-table column of a valid line, by name."""
    cols: dict[str, Column] = {name: _tok(i) for i, name in enumerate(HEADER_FIELDS)}
    cols["collect_dt"] = local_date_of_epoch(_int(_tok(0)), zone)
    cols["wifiinfo"] = _group(F.col("wifi_n"), F.lit(55), WIFI_FIELDS)
    cols["btinfocnt"] = _tok(F.col("bt_at"))
    cols["bt_info"] = _group(F.col("bt_n"), F.col("bt_at") + 1, BT_FIELDS)
    cols["magneticDataCnt"] = F.col("mag_n").cast("long")
    cols["magnetic_info"] = _group(F.col("mag_n"), F.col("mag_at") + 1, MAG_FIELDS)
    cols.update(_cell_block("cell_", F.col("cell_flag"), F.col("cell_at"), F.col("ref_n"), F.lit(True)))
    cell2_present = F.col("cell2_flag").isNotNull() | F.col("is258")
    cols.update(_cell_block("cell2_", F.col("cell2_flag"), F.col("cell2_at"), F.col("ref2_n"), cell2_present))
    e = F.col("ext_at")
    for k, name in enumerate(EXTENSION_FIELDS):
        cols[name] = F.when(F.col("is258"), _tok(e + k))
    cols["airpressinfoflag"] = F.col("press_flag")
    p_on = F.col("is258") & (F.col("press_flag") != "0")
    cols["delta"] = F.when(p_on, _tok(e + 11))
    cols["airpressdatacnt"] = F.when(p_on, _tok(e + 12))
    cols["airpress_data"] = F.when(p_on, _group(F.col("press_n"), e + 13, PRESSURE_FIELDS))
    return cols


def decode(valid_lines: DataFrame, zone: str = DEFAULT_ZONE, keep: list[str] | None = None) -> DataFrame:
    """Valid lines (with layout) as scan-table rows, plus the ``keep`` columns."""
    cols = decoded_columns(zone)
    extra = [F.col(c) for c in (keep or [])]
    return valid_lines.select(*extra, *[cols[name].cast(t).alias(name) for name, t in SCAN_COLUMNS])


def accepted(lines: DataFrame, ascii_only: bool = False) -> DataFrame:
    return validated(lines, ascii_only).where(F.col("reason").isNull())


def log_header(lines: DataFrame) -> DataFrame:
    return accepted(lines).select(
        "file_path", "line_no", *[_tok(i).alias(n) for i, n in enumerate(HEADER_FIELDS)]
    )


def _exploded(lines: DataFrame, array: Column, names: list[str]) -> DataFrame:
    rows = accepted(lines).select("file_path", "line_no", F.posexplode(array).alias("pos", "item"))
    return rows.select(
        "file_path", "line_no", F.col("pos").cast("int").alias("pos"),
        *[F.col(f"item.{n}").alias(n) for n in names],
    )


def log_wifi(lines: DataFrame) -> DataFrame:
    return _exploded(lines, decoded_columns()["wifiinfo"], WIFI_FIELDS)


def log_bluetooth(lines: DataFrame) -> DataFrame:
    return _exploded(lines, decoded_columns()["bt_info"], BT_FIELDS)


def log_magnetic(lines: DataFrame) -> DataFrame:
    rows = accepted(lines).select(
        "file_path", "line_no", F.col("mag_n").cast("long").alias("magneticDataCnt"),
        F.posexplode(decoded_columns()["magnetic_info"]).alias("pos", "item"),
    )
    return rows.select(
        "file_path", "line_no", F.col("pos").cast("int").alias("pos"),
        *[F.col(f"item.{n}").alias(n) for n in MAG_FIELDS], "magneticDataCnt",
    )


def _block_columns(prefix: str) -> list[str]:
    return [f"{prefix}infoFlag"] + [f"{prefix}{f}" for f in CELL_FIELDS] + [f"{prefix}MrleCnt", f"{prefix}ref_info"]


def log_cell(lines: DataFrame) -> DataFrame:
    cols = decoded_columns()
    return accepted(lines).select("file_path", "line_no", *[cols[c].alias(c) for c in _block_columns("cell_")])


def log_cell2(lines: DataFrame) -> DataFrame:
    cols = decoded_columns()
    return accepted(lines).select("file_path", "line_no", *[cols[c].alias(c) for c in _block_columns("cell2_")])


EXTENSION_COLUMNS = EXTENSION_FIELDS + ["airpressinfoflag", "delta", "airpressdatacnt", "airpress_data"]


def log_extension(lines: DataFrame) -> DataFrame:
    cols = decoded_columns()
    return (
        accepted(lines).where(F.col("is258"))
        .select("file_path", "line_no", *[cols[c].alias(c) for c in EXTENSION_COLUMNS])
    )


def collect_date(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    return accepted(lines).select(
        "file_path", "line_no", _tok(0).alias("idcsstoretime"),
        local_date_of_epoch(_int(_tok(0)), zone).alias("collect_dt"),
    )


#: Layout columns that :func:`ingest_summary` needs beside the scan columns.
SUMMARY_LAYOUT = ["file_path", "line_no", "wifi_n", "bt_n", "mag_n", "cell_flag", "cell2_flag"]


def ingest_summary(decoded: DataFrame) -> DataFrame:
    """One row per decoded line (with ``SUMMARY_LAYOUT`` kept): file, line, date, feed, device, declared AP
    count and the decoded group sizes."""
    return decoded.select(
        "file_path", "line_no", "collect_dt", "collecttype", "android_id", "wifiinfocnt",
        F.col("wifi_n").alias("n_wifi"), F.col("bt_n").alias("n_bt"), F.col("mag_n").alias("n_mag"),
        F.coalesce(F.col("cell_flag") == "1", F.lit(False)).alias("cell_present"),
        F.coalesce(F.col("cell2_flag") == "1", F.lit(False)).alias("cell2_present"),
    )
