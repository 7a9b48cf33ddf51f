"""Weather API payloads: the JSON schema, parsing, success test and reshaping.

A payload is the raw JSON text of one current-weather response.  Temperatures
arrive in Kelvin; observation time ``dt`` is in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_D, _I, _L, _S = T.DoubleType(), T.IntegerType(), T.LongType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONDITION = _struct(("id", _I), ("main", _S), ("description", _S), ("icon", _S))

PAYLOAD = _struct(
    ("coord", _struct(("lon", _D), ("lat", _D))),
    ("weather", T.ArrayType(CONDITION, True)),
    ("base", _S),
    ("main", _struct(("temp", _D), ("feels_like", _D), ("temp_min", _D), ("temp_max", _D),
                     ("pressure", _I), ("humidity", _I))),
    ("visibility", _I),
    ("wind", _struct(("speed", _D), ("deg", _I))),
    ("clouds", _struct(("all", _I))),
    ("dt", _L),
    ("sys", _struct(("country", _S))),
    ("timezone", _I),
    ("id", _L),
    ("name", _S),
    ("cod", _I),
)

# Kelvin of 0 degrees Celsius.
KELVIN_OFFSET = 273.15


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Stands behind every payload while it is parsed: it is read only if nothing but the payload stands before it.
_END = "end of payload"


def parse_payload(body: Column | str) -> Column:
    """Parse payload text into the PAYLOAD struct.

    Text that is not one JSON object from start to end gives NULL; a field of
    the wrong type (say, a text ``id``) is NULL on its own.
    """
    parsed = F.from_json(F.concat(F.lit("["), _c(body), F.lit(f',{{"base":"{_END}"}}]')), T.ArrayType(PAYLOAD))
    # The filter's argument names the parsed text, so that it is parsed once for all its uses.
    whole = F.filter(F.array(parsed), lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))["base"] == _END))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def with_payload(df: DataFrame, name: str = "p", body: str = "body") -> DataFrame:
    """Add the parsed payload as column ``name``.

    It comes out of a generator, which Spark never copies into later expressions, so
    each text is parsed once however many fields are read.
    """
    return df.select("*", F.explode(F.array(parse_payload(body))).alias(name))


def is_successful(status: Column | str, payload: Column | str) -> Column:
    """HTTP 200 and a body that parsed as a JSON object with numeric ``id`` and ``dt``."""
    p = _c(payload)
    return F.coalesce((_c(status) == 200) & p["id"].isNotNull() & p["dt"].isNotNull(), F.lit(False))


def kelvin_to_celsius(c: Column | str, digits: int | None = 2) -> Column:
    """Kelvin to Celsius, rounded half up to ``digits`` decimals (no rounding with None); NULL-safe."""
    celsius = _c(c) - F.lit(KELVIN_OFFSET)
    return F.round(celsius, digits) if digits is not None else celsius


def first_condition(payload: Column | str, field: str = "description") -> Column:
    """A field of the first weather condition; NULL when there is none."""
    return F.get(_c(payload)["weather"], 0)[field]


def city_key(requested_key: Column | str) -> Column:
    """The requested city name, trimmed and lower-cased."""
    return F.lower(F.trim(_c(requested_key)))


def observation_struct(p: Column | str) -> dict[str, Column]:
    """Columns of a nested observation built from a parsed payload.

    city = {id, name, country, coord}; obs_time = dt as an instant; main holds
    Celsius readings with renamed fields; wind and conditions are kept as sent.
    """
    p = _c(p)
    return {
        "city": F.struct(p["id"].alias("id"), p["name"].alias("name"),
                         p["sys"]["country"].alias("country"),
                         F.when(p["coord"].isNotNull(),
                                F.struct(p["coord"]["lon"].alias("lon"), p["coord"]["lat"].alias("lat")))
                         .alias("coord")),
        "obs_time": F.timestamp_seconds(p["dt"]),
        "main": F.when(p["main"].isNotNull(), F.struct(
            kelvin_to_celsius(p["main"]["temp"]).alias("temp_c"),
            kelvin_to_celsius(p["main"]["feels_like"]).alias("feels_like_c"),
            p["main"]["pressure"].alias("pressure_hpa"),
            p["main"]["humidity"].alias("humidity_pct"))),
        "wind": p["wind"],
        "clouds_pct": p["clouds"]["all"],
        "visibility_m": p["visibility"],
        "weather": p["weather"],
    }


def flat_daily_row(p: Column | str) -> dict[str, Column]:
    """Flat daily row of a payload: UTC date of dt, city name, Celsius, humidity, first description."""
    p = _c(p)
    return {
        "weather_date": F.date_from_unix_date(F.floor(p["dt"] / 86400).cast("int")),
        "city": p["name"],
        "temp_c": kelvin_to_celsius(p["main"]["temp"]),
        "humidity": p["main"]["humidity"],
        "description": first_condition(p),
    }


def with_defaults(p: Column | str, unknown_city: str = "Unknown", no_condition: str = "N/A") -> dict[str, Column]:
    """Dashboard fields with defaults: missing name -> Unknown, missing condition -> N/A, numbers NULL."""
    p = _c(p)
    return {
        "city_name": F.coalesce(p["name"], F.lit(unknown_city)),
        "temp_c": kelvin_to_celsius(p["main"]["temp"], None),
        "condition": F.coalesce(first_condition(p), F.lit(no_condition)),
        "lat": p["coord"]["lat"],
        "lon": p["coord"]["lon"],
    }
