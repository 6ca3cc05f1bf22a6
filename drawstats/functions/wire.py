"""Wire JSON codecs: draw records to broker messages and back.

A message value is a UTF-8 JSON object with the nine wire fields; the key,
when present, is the series code.  Both directions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawstats.functions.columns import format_date, pack_tier
from drawstats.schema import DATE_FIELD, NULL_TEXT, PRIZE_COLUMNS, SPECIAL_FIELD, TIER_FIELDS, WIRE_FIELDS

_CORRUPT = "_corrupt_record"
_DECODE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in WIRE_FIELDS]
                              + [T.StructField(_CORRUPT, T.StringType())])
# Strict JSON: no single quotes, NaN, comments or unquoted names.
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}


def wire_struct(draw_date: str = "draw_date", special: str = "special") -> Column:
    """The nine wire fields of a typed draw.

    The day as ``dd-MM-yyyy``; a NULL special as the text ``null``; tiers
    joined by single spaces with NULL slots as ``null``; a NULL tier stays
    NULL (JSON null).
    """
    fields = [format_date(draw_date, "wire").alias(DATE_FIELD),
              F.coalesce(F.col(special), F.lit(NULL_TEXT)).alias(SPECIAL_FIELD)]
    fields += [pack_tier(c).alias(f) for c, f in zip(PRIZE_COLUMNS, TIER_FIELDS)]
    return F.struct(*fields)


def encode_draws(draws: DataFrame, key: str | None = "series") -> DataFrame:
    """Broker records (key, value) of typed draws: the series as UTF-8 key, wire JSON as value."""
    value = F.to_json(wire_struct(), {"ignoreNullFields": "false"}).cast("binary")
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return draws.select(key_col.alias("key"), value.alias("value"))


def parsed_value(value: str = "value") -> Column:
    """The binary JSON value parsed once into the nine wire fields and a corrupt-record column.

    The condition is always true.  It depends on the task, so Spark neither
    repeats the parse per field nor copies it into filters pushed to the scan.
    """
    return F.from_json(F.when(F.spark_partition_id() >= 0, F.col(value).cast("string")), _DECODE_SCHEMA, _STRICT_JSON)


def decoded_fields(parsed: str = "parsed", text: str = "text") -> list[Column]:
    """The nine wire fields and ``corrupt`` from a parsed value and its text.

    ``corrupt`` is true when the value is not a single JSON object (truncated,
    empty, ``null``, an array, plain text); its fields are then all NULL.  A
    JSON string field gives the string, a number its JSON text, a JSON null or
    a missing field NULL; other fields are ignored.
    """
    p = F.col(parsed)
    # Spark's reader stops after the first complete value, so "{..}{..}" or
    # "{..}, {..}" would pass as one object.  Wrapped as "[" + text + ",0]", a
    # single value makes an array of exactly two elements, and as the first of two
    # members it makes an object with two keys.  Text that closes one wrapping
    # itself breaks the other.  Both skip nested content and are checked last, so
    # only values that parsed as an object pay for them.
    elements = F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit(",0]")))
    members = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), F.col(text), F.lit(',"w":0}'))))
    is_object = (p.isNotNull() & p[_CORRUPT].isNull() & F.col(text).rlike(r"\}\s*\z") & (elements == 2) & (members == 2))
    corrupt = ~F.coalesce(is_object, F.lit(False))
    return [F.when(~corrupt, p[f]).alias(f) for f in WIRE_FIELDS] + [corrupt.alias("corrupt")]


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per broker record: ``keep`` columns, series (key as UTF-8), nine wire fields, corrupt.

    Each value is parsed once, whatever is filtered or selected afterwards.
    """
    parsed = messages.select(*keep, F.col("key").cast("string").alias("series"),
                             F.col("value").cast("string").alias("text"), parsed_value().alias("parsed"))
    return parsed.select(*keep, "series", *decoded_fields())
