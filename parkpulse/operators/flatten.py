"""Flatten usable landed lines into the two silver row shapes.

Both run inside one stage (no shuffle): a line's nested arrays are expanded
with ``explode``/``posexplode`` generators and fields are read by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkpulse.functions.json import as_double, as_long, json_array, json_scalar, scalar_offence, typed
from parkpulse.functions.waits import wait_category
from parkpulse.schemas import PARK_CATALOG_COLUMNS, RIDE_WAITS_COLUMNS
from parkpulse.sources.landed import wait_documents

# Columns kept beside the silver columns so later steps know where a row came from.
RIDE_LINEAGE = ["file_path", "line_id", "landed_at"]
PARK_LINEAGE = ["file_path", "line_no", "park_pos", "region"]


# Typed fields of a ride element: column, name in the element and type.
RIDE_FIELDS = [
    ("ride_id", "id", "bigint"),
    ("ride_name", "name", "string"),
    ("is_open", "is_open", "boolean"),
    ("wait_time", "wait_time", "bigint"),
    ("last_updated", "last_updated", "timestamp"),
]


# What tells a ride's state and wait.
OBSERVED_FIELDS = [field for field in RIDE_FIELDS if field[0] in ("ride_id", "is_open", "wait_time")]


def _held(kind: str) -> str:
    """Type in which a ride element holds a field; instants are cast later, as their
    text is needed where they don't cast."""
    return "string" if kind == "timestamp" else kind


def _read_lines(lines: DataFrame, wanted: list[tuple[str, str, str]]) -> DataFrame:
    """Lines with ``plain`` and ``doc``, whether they were classified before or not."""
    rides = f"array<struct<{','.join(f'{name}:{_held(kind)}' for _, name, kind in wanted)}>>"
    if "doc" not in lines.columns:
        return wait_documents(lines, rides)
    if "plain" in lines.columns:
        return lines
    return lines.withColumn("plain", F.lit(None).cast(f"struct<lands:array<struct<id:bigint,name:string,rides:{rides}>>,rides:{rides}>"))


def _document_groups(wanted: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The root rides of a ``doc`` and its lands, with values as VARIANTs."""
    rides = f"array<struct<{','.join(f'{name}:variant' for _, name, _ in wanted)}>>"
    return F.try_variant_get("doc", "$.rides", rides), F.try_variant_get("doc", "$.lands", f"array<struct<id:variant,name:variant,rides:{rides}>>")


def ride_elements(
    lines: DataFrame, also: dict[str, Column] | None = None, wanted: list[tuple[str, str, str]] = RIDE_FIELDS
) -> DataFrame:
    """One row per ride element of each usable waits line, as a struct ``r`` of its
    ``wanted`` fields, with the snapshot time, park id and the land it sits in.

    Root ``rides`` elements get land_id NULL and land name 'General'; each
    ``lands`` element's ``rides`` get that land's id and name.  Non-arrays give
    no rows and lines that are no JSON object give none.  With ``also``, every
    line gives one more row, which holds these columns and no ride.
    """
    lines = _read_lines(lines, wanted)
    root, lands = _document_groups(wanted)

    def typed_rides(rides: Column) -> Column:
        return F.transform(rides, lambda r: F.struct(*[typed(json_scalar(r[name]), _held(kind)).alias(name) for _, name, kind in wanted]))

    def typed_land(g: Column) -> Column:
        return F.struct(as_long(json_scalar(g["id"])).alias("id"), json_scalar(g["name"]).alias("name"), typed_rides(g["rides"]).alias("rides"))

    def group(name: Column, rides: Column) -> Column:
        return F.struct(F.lit(None).cast("bigint").alias("id"), name.alias("name"), rides.alias("rides"))

    plain = F.col("plain").isNotNull()
    root = F.when(plain, F.col("plain.rides")).otherwise(typed_rides(root))
    lands = F.when(plain, F.col("plain.lands")).otherwise(F.transform(lands, typed_land))
    line = group(F.lit(None).cast("string"), F.array(F.lit(None)).cast(_type_of(lines, "plain.rides")))
    first = [line] if also else []
    per_group = lines.select(
        F.col("snapshot_ts").alias("timestamp"), "park_id", *RIDE_LINEAGE,
        F.posexplode(F.concat(F.array(*first, group(F.lit("General"), root)), F.coalesce(lands, F.array()))).alias("at", "g"),
        *[column.alias(name) for name, column in (also or {}).items()])
    of_line = F.col("at") == 0
    return per_group.select(
        "timestamp", "park_id", *RIDE_LINEAGE, F.col("g.id").alias("land_id"), F.col("g.name").alias("land_name"),
        *([of_line.alias("of_line")] if also else []),
        *[F.when(of_line, F.col(name)).alias(name) for name in also or {}],
        F.explode("g.rides").alias("r"),
    )


def _type_of(rows: DataFrame, name: str) -> T.DataType:
    return rows.select(name).schema[0].dataType


def _typed_rides(elements: DataFrame, *keep: str) -> DataFrame:
    fields = [
        (typed(F.col(f"r.{name}"), kind) if kind == "timestamp" else F.col(f"r.{name}")).alias(column) for column, name, kind in RIDE_FIELDS]
    rows = elements.select("timestamp", "park_id", "land_id", "land_name", *fields, *RIDE_LINEAGE, *keep)
    return rows.select(
        *RIDE_WAITS_COLUMNS[:8], wait_category(F.col("wait_time")).alias("wait_time_category"), "last_updated", *RIDE_LINEAGE, *keep)


def ride_rows(lines: DataFrame) -> DataFrame:
    """One typed row per ride occurrence of each usable waits line.

    A null element gives a row of NULL ride fields; nothing is deduplicated.
    Input: lines with their versions, or rows of :func:`classify_wait_lines`.
    Output: the ten silver columns plus ``file_path`` and ``line_id``.
    """
    return _typed_rides(ride_elements(lines))


def observed_rides(lines: DataFrame) -> DataFrame:
    """The rows of :func:`ride_rows` with what observations need of them: snapshot
    time, park, ride, state and wait.  Names and the time of the last update, most
    of a row's text, are not taken out of the lines."""
    fields = [F.col(f"r.{name}").alias(column) for column, name, _ in OBSERVED_FIELDS]
    return ride_elements(lines, wanted=OBSERVED_FIELDS).select("timestamp", "park_id", *fields, "file_path")


def _offence(name: str, raw: Column) -> Column:
    return F.struct(F.lit(name).alias("field"), raw.alias("raw"))


def _document_offences() -> Column:
    """Numbers and booleans of a ``doc``'s rides whose text does not cast."""
    root, lands = _document_groups(RIDE_FIELDS)
    none = F.array().cast("array<struct<field:string,raw:string>>")

    def wrong(rides: Column) -> Column:
        def of_ride(r: Column) -> Column:
            texts = [(column, json_scalar(r[name]), kind) for column, name, kind in RIDE_FIELDS if _held(kind) != "string"]
            return F.array_compact(F.array(*[F.when(scalar_offence(text, kind), _offence(column, text)) for column, text, kind in texts]))
        return F.coalesce(F.flatten(F.transform(rides, of_ride)), none)

    return F.concat(wrong(root), F.coalesce(F.flatten(F.transform(lands, lambda g: wrong(g["rides"]))), none))


def checked_ride_rows(lines: DataFrame) -> DataFrame:
    """The rows of :func:`ride_rows` with ``offences``: fields whose text does not
    cast, as (field, raw), or NULL.

    A line gives one more row, without a ride and with ``of_line`` true, for what
    is wrong with the line itself (its folder, its text or its park id) and with
    the numbers and booleans of its rides.
    """
    lines = _read_lines(lines, RIDE_FIELDS)
    park_id = json_scalar(F.col("doc"), "$.park_id")
    folder = F.concat_ws("/", "year", "month", "day", "hour", "minute")
    own = (
        F.when(F.col("status") == "bad_partition", _offence("partition", folder))
        .when(F.col("status") != "ok", _offence("line", F.col("line")))
        .when(scalar_offence(park_id, "bigint"), _offence("park_id", park_id))
    )
    found = F.when(F.col("plain").isNull(), F.concat(F.array_compact(F.array(own)), _document_offences()))
    rows = _typed_rides(ride_elements(lines, {"own": found}), "of_line", "own", "r")
    text = F.col("r.last_updated")
    late = F.when(text.isNotNull() & F.col("last_updated").isNull(), F.array(_offence("last_updated", text)))
    return rows.withColumn("offences", F.coalesce(F.when(F.size("own") > 0, F.col("own")), late)).drop("own", "r")


def park_elements(lines: DataFrame) -> DataFrame:
    """One row per element (VARIANT ``p``) of each usable catalog line's
    ``parks`` array, with its company, load minute and document position."""
    d = F.col("doc")
    return lines.select(
        "line_id",
        as_long(json_scalar(d, "$.id")).alias("company_id"),
        json_scalar(d, "$.name").alias("company_name"),
        F.col("snapshot_ts").alias("loaded_at"),
        "file_path", "line_no", "region",
        F.posexplode(json_array(d, "$.parks")).alias("park_pos", "p"),
    )


def catalog_parks(ok_lines: DataFrame, processed_at=None) -> DataFrame:
    """One typed row per element of each usable catalog line's ``parks`` array.

    Standalone entries (no ``parks`` key) and empty or non-array ``parks`` give
    no rows.  ``processed_at`` is one instant for the whole refresh (the current
    time unless given).  Output: the thirteen silver columns plus the document
    position (``file_path, line_no, park_pos``) and ``region``.
    """
    stamp = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    exploded = park_elements(ok_lines)
    p = F.col("p")
    parks = exploded.select(
        "company_id", "company_name",
        as_long(json_scalar(p, "$.id")).alias("park_id"),
        json_scalar(p, "$.name").alias("park_name"),
        json_scalar(p, "$.continent").alias("continent"),
        json_scalar(p, "$.country").alias("country"),
        as_double(json_scalar(p, "$.latitude")).alias("latitude"),
        as_double(json_scalar(p, "$.longitude")).alias("longitude"),
        json_scalar(p, "$.timezone").alias("timezone"),
        "loaded_at", "file_path", "line_no", "park_pos", "region",
    )
    return parks.select(
        *PARK_CATALOG_COLUMNS[:10],
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("has_coordinates"),
        F.col("timezone").isNotNull().alias("has_timezone"),
        stamp.alias("processed_at"),
        *PARK_LINEAGE,
    )
