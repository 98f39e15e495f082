"""JSON-lines posts: permissive decoding with the fixed post schema, and encoding.

Decoding follows the rules of the history files and of the live topic alike:

* a line that is not one complete JSON object decodes to nulls in all fields;
* an absent, null or unconvertible field is null; integers become doubles;
  NaN becomes null; unknown fields are ignored; escapes are decoded;
* timestamps are ``YYYY-MM-DD HH:MM:SS`` with an optional fraction and an
  optional ``T`` separator, read as UTC, with a trailing offset applied; numbers
  and shorter forms are no timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions.bands import clean_score
from murmur.functions.text import WHITE_SPACE_CLASS
from murmur.functions.timecols import MICROS_PER_DAY
from murmur.schemas import POST

JSON_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
CORRUPT = "_corrupt_record"
# The time is read as text, since Spark would also take a number or a bare year for one.
POST_WITH_CORRUPT = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name == "timestamp" else f.dataType, True) for f in POST.fields]
    + [T.StructField(CORRUPT, T.StringType(), True)]
)
ZONE = r"(Z|[+-]\d\d:\d\d)$"
STATED_TIME = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$"
JSON_SPACE = " \t\r\n"
BLANK_LINE = f"^[{WHITE_SPACE_CLASS}]*$"
# Non-numeric number tokens that Spark's JSON reader accepts as doubles.
NON_NUMERIC_VALUE = r":\s*-?(?:NaN|Infinity)\s*([,}])"


def is_blank(line: Column) -> Column:
    """Empty or white-space-only line."""
    return line.rlike(BLANK_LINE)


def _object_shape(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(JSON_SPACE))
    return trimmed.startswith("{") & trimmed.endswith("}")


def _is_object(text: Column, corrupt: Column) -> Column:
    # A clean parse of a braced text is an object. A flagged parse is either a
    # malformed text or an object with an unconvertible field; a strict parse
    # of the keys, run only for flagged rows, tells them apart. The parser stops
    # after the first value, so the text must also count as one array element,
    # which needs no second parse if its only closing brace is its end.
    trimmed = F.btrim(text, F.lit(JSON_SPACE))
    numeric = F.regexp_replace(text, NON_NUMERIC_VALUE, ": null$1")
    strict = F.json_object_keys(numeric).isNotNull() & ~F.btrim(text, F.lit(JSON_SPACE)).rlike(r"^\{\s*'")
    counted = F.json_array_length(F.concat(F.lit("["), numeric, F.lit("]"))) == 1
    single = F.when(F.instr(trimmed, "}") == F.length(trimmed), F.lit(True)).otherwise(counted)
    return F.coalesce(
        _object_shape(text) & F.when(corrupt.isNull(), F.lit(True)).otherwise(strict) & single, F.lit(False)
    )


def stated_time(text: Column) -> Column:
    """A timestamp written in the stated form; null for anything else."""
    zoned = F.when(text.rlike(ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(STATED_TIME), zoned.try_cast("timestamp"))


def _parse(text: Column) -> Column:
    return F.from_json(text, POST_WITH_CORRUPT, {**JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT})


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one well-formed JSON object."""
    return _is_object(text, _parse(text).getField(CORRUPT))


def decoded(df: DataFrame, text: Column, *keep: str, object_flag: str | None = None) -> DataFrame:
    """``keep`` columns plus ``timestamp, text, sentiment`` decoded from ``text``.

    The parsed struct is projected once and its fields read in the next
    projection, so the JSON text is parsed once per row. ``object_flag`` names
    an optional boolean column telling whether the text was one JSON object.
    """
    parsed = _parse(text)
    is_object = _is_object(text, parsed.getField(CORRUPT))
    staged = df.select(*keep, is_object.alias("_is_object"), parsed.alias("_post"))
    post = F.when(F.col("_is_object"), F.col("_post"))
    flag = [F.col("_is_object").alias(object_flag)] if object_flag else []
    return staged.select(
        *keep,
        *flag,
        stated_time(post.getField("timestamp")).alias("timestamp"),
        post.getField("text").alias("text"),
        clean_score(post.getField("sentiment")).alias("sentiment"),
    )


def decode_post(text: Column) -> Column:
    """Struct ``(timestamp, text, sentiment)`` decoded from a JSON text."""
    parsed = _parse(text)
    valid = F.when(_is_object(text, parsed.getField(CORRUPT)), parsed)
    return F.struct(
        stated_time(valid.getField("timestamp")).alias("timestamp"),
        valid.getField("text").alias("text"),
        clean_score(valid.getField("sentiment")).alias("sentiment"),
    )


def utf8_text(value: Column) -> Column:
    """Message bytes as text; null for null or invalid UTF-8."""
    text = value.cast("string")
    return F.when(F.coalesce(F.is_valid_utf8(text), F.lit(False)), text)


def decode_bytes(value: Column) -> Column:
    """Decode message bytes: null, invalid UTF-8 or a non-object give all nulls."""
    return decode_post(utf8_text(value))


def format_utc(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` in UTC, with ``.ffffff`` only for a fractional second.

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / MICROS_PER_DAY)
    rest = micros - day * MICROS_PER_DAY
    seconds = F.floor(rest / 1_000_000)
    fraction = rest - seconds * 1_000_000

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":", two(F.floor(seconds / 3600)), two(F.floor(seconds / 60) % 60), two(seconds % 60)
    )
    text = F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        clock,
        F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise(
            F.lit("")
        ),
    )
    return F.when(ts.isNotNull(), text)


def encode_post(timestamp: Column, text: Column, sentiment: Column) -> Column:
    """One post as a JSON object string; null fields are omitted."""
    return F.to_json(
        F.struct(
            format_utc(timestamp).alias("timestamp"),
            text.alias("text"),
            sentiment.cast("double").alias("sentiment"),
        )
    )
