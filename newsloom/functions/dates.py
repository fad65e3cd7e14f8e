"""Free-form posting dates: repair, parse to UTC, and choose among candidates.

Spark's datetime patterns cannot read weekday names, read ``yy`` = 85 as 2085 and reject odd offsets,
so layouts are matched with regular expressions, fields are extracted as numbers and the zone offset
is subtracted as seconds. Zone abbreviations come from a lookup table joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.headers import blank_trim
from newsloom.operators.lookup import broadcast_if_small

# Accepted layouts, case-insensitive, each with an optional leading weekday name.
_WEEKDAY = r"(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,?\s*)?"
_MONTH = (
    r"(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t(?:ember)?)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
_ZONE = r"(?:\s*([+-]\d{4}|[a-z]+))?"
_TIME = r"(\d{1,2}):(\d{2})(?::(\d{2}))?"
_FULL_TIME = r"(\d{1,2}):(\d{2}):(\d{2})"
# Each pattern is rewritten to "\u0001year|month|day|hour|minute|second|zone".
_LAYOUTS = [
    # RFC 2822: d Mon yyyy hh:mm[:ss] zone
    (rf"(?i)^\s*{_WEEKDAY}(\d{{1,2}})\s+{_MONTH}\s+(\d{{4}}|\d{{2}})\s+{_TIME}{_ZONE}\s*$", "$3|$2|$1|$4|$5|$6|$7"),
    # RFC 850: dd-Mon-yy hh:mm:ss zone
    (rf"(?i)^\s*{_WEEKDAY}(\d{{1,2}})-{_MONTH}-(\d{{2}})\s+{_FULL_TIME}{_ZONE}\s*$", "$3|$2|$1|$4|$5|$6|$7"),
    # ctime: Mon d hh:mm:ss yyyy [zone]
    (rf"(?i)^\s*{_WEEKDAY}{_MONTH}\s+(\d{{1,2}})\s+{_FULL_TIME}\s+(\d{{4}}){_ZONE}\s*$", "$6|$1|$2|$3|$4|$5|$7"),
    # ISO 8601: yyyy-mm-dd[ T]hh:mm[:ss][zone]
    (rf"(?i)^\s*{_WEEKDAY}(\d{{4}})-(\d{{2}})-(\d{{2}})(?:\s+|t){_TIME}{_ZONE}\s*$", "$1|$2|$3|$4|$5|$6|$7"),
]
_MARK = "\u0001"
_MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"

# Offsets that no real zone has, after a time of day: +15..+30 and -13..-30 hours.
_IMPOSSIBLE_OFFSET = r"(\d{1,2}:\d{2}(?::\d{2})?)\s+(?:\+(?:1[5-9]|2\d|30)|-(?:1[3-9]|2\d|30))\d{2}(?!\d).*$"


def repair_date(raw: Column) -> Column:
    """Cut at the first '(' and trim; then drop an impossible zone offset after the time of day."""
    cut = blank_trim(F.substring_index(raw, "(", 1))
    return blank_trim(F.regexp_replace(cut, _IMPOSSIBLE_OFFSET, "$1"))


def _int(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c).try_cast("int")


def canonical_date(repaired: Column) -> Column:
    """The repaired string rewritten to ``\\u0001year|month|day|hour|minute|second|zone`` by the first
    layout that matches; unchanged (no marker) when none does."""
    canon = repaired
    for pattern, replacement in _LAYOUTS:
        canon = F.regexp_replace(canon, pattern, _MARK + replacement)
    return canon


def date_fields(canon: Column) -> Column:
    """Struct of local year, month, day, hour, minute, second and zone text from a canonical date;
    NULL if no layout matched."""
    parts = F.split(F.substring(canon, 2, 1 << 20), r"\|")
    month_text = parts[1]
    month = F.when(
        month_text.rlike(r"^\d+$"), _int(month_text)
    ).otherwise(((F.instr(F.lit(_MONTHS), F.lower(F.substring(month_text, 1, 3))) + 2) / 3).cast("int"))
    year = _int(parts[0])
    year = F.when(year < 70, year + 2000).when(year < 100, year + 1900).otherwise(year)
    second = F.coalesce(_int(parts[5]), F.lit(0))
    fields = F.struct(
        year.alias("year"),
        month.alias("month"),
        _int(parts[2]).alias("day"),
        _int(parts[3]).alias("hour"),
        _int(parts[4]).alias("minute"),
        second.alias("second"),
        F.upper(parts[6]).alias("zone"),
    )
    return F.when(F.startswith(canon, F.lit(_MARK)), fields)


def _numeric_offset(zone: Column) -> Column:
    sign = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
    hours = F.substring(zone, 2, 2).try_cast("int")
    minutes = F.substring(zone, 4, 2).try_cast("int")
    return sign * (hours * 3600 + minutes * 60)


def parse_dates(df: DataFrame, columns: dict[str, str], zones: DataFrame) -> DataFrame:
    """For each ``repaired column -> output prefix``, add ``<prefix>_ts`` (UTC timestamp),
    ``<prefix>_midnight`` (local time exactly 00:00:00) and ``<prefix>_zone_named``.

    Numeric zones are ``+hhmm``/``-hhmm``; names are looked up in ``zones(abbr, offset_seconds)``
    ignoring case; an unknown or missing zone means UTC. Impossible calendar values give NULL.
    """
    lookup = broadcast_if_small(
        zones.select(F.upper("abbr").alias("_abbr"), F.col("offset_seconds").alias("_offset")).dropDuplicates(["_abbr"]),
        max_rows=100_000,
    )
    out = df
    for column, prefix in columns.items():
        f = f"_{prefix}_f"
        out = out.withColumn(f"_{prefix}_canon", canonical_date(F.col(column)))
        out = out.withColumn(f, date_fields(F.col(f"_{prefix}_canon"))).drop(f"_{prefix}_canon")
        zone_key = F.when(~F.col(f)["zone"].rlike(r"^[+-]"), F.col(f)["zone"])
        named = lookup.withColumnsRenamed({"_abbr": f"_{prefix}_abbr", "_offset": f"_{prefix}_offset"})
        out = out.join(named, zone_key == F.col(f"_{prefix}_abbr"), "left")
        zone = F.col(f)["zone"]
        offset = F.when(zone.rlike(r"^[+-]"), _numeric_offset(zone)).otherwise(
            F.coalesce(F.col(f"_{prefix}_offset"), F.lit(0))
        )
        valid_clock = (
            (F.col(f)["hour"] <= 23) & (F.col(f)["minute"] <= 59) & (F.col(f)["second"] <= 59)
        )
        local = F.try_make_timestamp(
            F.col(f)["year"],
            F.col(f)["month"],
            F.col(f)["day"],
            F.col(f)["hour"],
            F.col(f)["minute"],
            F.col(f)["second"],
            F.lit("UTC"),
        )
        ts = F.when(valid_clock, F.timestamp_seconds(F.unix_seconds(local) - offset))
        out = (
            out.withColumn(f"{prefix}_ts", ts)
            .withColumn(
                f"{prefix}_midnight",
                (F.col(f)["hour"] == 0) & (F.col(f)["minute"] == 0) & (F.col(f)["second"] == 0),
            )
            .withColumn(f"{prefix}_zone_named", F.col(f"{prefix}_ts").isNotNull() & F.col(f"_{prefix}_abbr").isNotNull())
            .drop(f, f"_{prefix}_abbr", f"_{prefix}_offset")
        )
    return out


def first_parsed(prefixes: list[str], skip_midnight: bool = False) -> tuple[Column, Column]:
    """(timestamp, index of the chosen candidate) for the first candidate that parses.

    With ``skip_midnight``, the first candidate that parses and is not local midnight wins, else the
    first that parses.
    """
    ts = [F.col(f"{p}_ts") for p in prefixes]
    plain = F.coalesce(*ts)
    plain_idx = F.coalesce(*[F.when(t.isNotNull(), F.lit(i)) for i, t in enumerate(ts)])
    if not skip_midnight:
        return plain, plain_idx
    good = [F.when(F.col(f"{p}_ts").isNotNull() & ~F.col(f"{p}_midnight"), F.col(f"{p}_ts")) for p in prefixes]
    good_idx = F.coalesce(
        *[F.when(F.col(f"{p}_ts").isNotNull() & ~F.col(f"{p}_midnight"), F.lit(i)) for i, p in enumerate(prefixes)]
    )
    return F.coalesce(*good, plain), F.coalesce(good_idx, plain_idx)
