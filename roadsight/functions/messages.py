"""Expressions that decode one frame message.

A message is UTF-8 JSON of the form
``{"camera_id", "timestamp", "image_id", "image", "objects": [{"class_id", "bbox"}]}``.
It is parsed once into a VARIANT; typed fields are read from it so that a
value of the wrong JSON type (a number where text belongs, text where a list
belongs) is recognised instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date 'T' hh:mm:ss, an optional 1-6 digit fraction, an optional 'Z'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"

# Per-object box states.
BOX_OK = "ok"
BOX_NONE = "no_box"
BOX_BAD = "bad_box"
BOX_NULL_OBJECT = "null_object"

OBJECT_TYPE = (
    "array<struct<class_id:int,class_present:boolean,box_state:string,bbox:array<float>>>"
)


def json_type(v: Column) -> Column:
    """Name of the JSON type held by a variant (``STRING``, ``BIGINT``, ``OBJECT<..>``, ...)."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    """True for a variant that holds a JSON number; text and booleans are not converted."""
    return F.coalesce(json_type(v).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.lit(False))


def field(v: Column, path: str) -> Column:
    """Sub-variant at ``path``; SQL NULL when the key is absent."""
    return F.variant_get(v, path, "variant")


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def _inspect_objects(v: Column) -> Column:
    """Element-by-element decoding of ``objects`` that tells every JSON type apart.

    Slower than ``_typed_objects``; used only for messages the typed read cannot
    represent faithfully (a box or class of the wrong type, a null class id).
    """
    items = F.try_variant_get(v, "$.objects", "array<variant>")

    def one(e: Column) -> Column:
        bbox_raw = field(e, "$.bbox")
        bbox = F.try_variant_get(e, "$.bbox", "array<float>")
        numbers = F.forall(F.try_variant_get(e, "$.bbox", "array<variant>"), is_number)
        is_null_obj = e.isNull() | is_json_null(e)
        state = (
            F.when(is_null_obj, F.lit(BOX_NULL_OBJECT))
            .when(bbox_raw.isNull() | is_json_null(bbox_raw) | (F.size(bbox) == 0), F.lit(BOX_NONE))
            .when(
                bbox.isNotNull() & (F.size(bbox) == 4) & ~F.exists(bbox, lambda x: x.isNull()) & numbers,
                F.lit(BOX_OK),
            )
            .otherwise(F.lit(BOX_BAD))
        )
        cls_raw = field(e, "$.class_id")
        return F.struct(
            F.when(~is_null_obj, F.try_variant_get(e, "$.class_id", "int")).alias("class_id"),
            (~is_null_obj & cls_raw.isNotNull()).alias("class_present"),
            state.alias("box_state"),
            F.when(state == BOX_OK, bbox).alias("bbox"),
        )

    return F.transform(items, one)


def _box_state(bbox: Column) -> Column:
    return (
        F.when(bbox.isNull() | (F.size(bbox) == 0), F.lit(BOX_NONE))
        .when((F.size(bbox) == 4) & ~F.exists(bbox, lambda x: x.isNull()), F.lit(BOX_OK))
        .otherwise(F.lit(BOX_BAD))
    )


def _typed_objects(typed: Column) -> Column:
    def one(o: Column) -> Column:
        state = F.when(o.isNull(), F.lit(BOX_NULL_OBJECT)).otherwise(_box_state(o["bbox"]))
        return F.struct(
            o["class_id"].alias("class_id"),
            o["class_id"].isNotNull().alias("class_present"),
            state.alias("box_state"),
            F.when(state == BOX_OK, o["bbox"]).alias("bbox"),
        )
    return F.transform(typed, one)


# Declared schema of a frame message. Scalars are read as VARIANT so their JSON
# type can be checked (a number is not a camera id); the object list is typed.
# A value that does not fit its declared type marks the message in _corrupt.
MESSAGE_SCHEMA = (
    "camera_id variant, timestamp variant, image_id variant, image variant, "
    "objects array<struct<class_id:int,bbox:array<float>>>, _corrupt string"
)
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def decode_message(text: Column) -> Column:
    """Parse message text with the declared schema (one pass of the JSON reader)."""
    return F.from_json(text, MESSAGE_SCHEMA, JSON_OPTIONS)


def is_one_value(text: Column, message: Column) -> Column:
    """True when the whole text is one JSON value in valid UTF-8, with nothing before or after it.

    The reader stops at the end of the first value, so ``message`` says only how
    that one begins. Where the text has just the closing braces of the message
    and its objects, and ends with one, nothing can follow. Other texts, with
    braces in a string or more fields than usual, are parsed again within a list:
    alone they are its only element, and before a 0 the first of two.
    """
    closing = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("}"), F.lit("")))
    objects = F.coalesce(F.array_size(F.filter(message["objects"], lambda o: o.isNotNull())), F.lit(0))
    usual = (closing == objects + 1) & F.endswith(text, F.lit("}"))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(F.is_valid_utf8(text) & F.when(usual, F.lit(True)).otherwise(alone & followed), F.lit(False))


def string_value(v: Column) -> Column:
    """Text of a variant that holds a JSON string, else NULL."""
    return F.when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def objects_of(message: Column, text: Column) -> Column:
    """The ``objects`` list, one struct per element, NULL when it is not a list.

    Each element carries its class id, whether a class key was present, the
    box state (ok / no_box / bad_box / null_object) and, when ok, the four box
    numbers as 32-bit floats. Messages whose values all fit the declared types
    take the typed list; the few with a value of another type, or with a null
    class id, are decoded again element by element from ``text``.
    """
    typed = message["objects"]
    needs_inspection = message["_corrupt"].isNotNull() | F.coalesce(
        F.exists(typed, lambda o: o.isNotNull() & o["class_id"].isNull()), F.lit(False))
    return F.when(needs_inspection, _inspect_objects(F.try_parse_json(text))).otherwise(
        _typed_objects(typed))


def event_time_of(raw_time: Column) -> Column:
    """UTC instant of an accepted event-time text, NULL otherwise.

    The text is zone-less and means UTC, so a 'Z' is appended before the cast;
    the result does not depend on the session time zone.
    """
    body = F.regexp_replace(raw_time, "Z$", "")
    return F.when(
        raw_time.rlike(EVENT_TIME_PATTERN),
        F.concat(body, F.lit("Z")).try_cast("timestamp"),
    )


def time_kind_of(raw_time: Column, event_time: Column) -> Column:
    return (
        F.when(raw_time.isNull(), F.lit("null"))
        .when(event_time.isNull(), F.lit("invalid"))
        .when(F.instr(raw_time, ".") > 0, F.lit("fraction"))
        .otherwise(F.lit("whole_second"))
    )
