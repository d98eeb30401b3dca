"""Box and frame expressions of the live monitor and the batch reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadsight.functions.messages import BOX_BAD, BOX_NULL_OBJECT, BOX_OK

# Frame size assumed by the live monitor, in pixels.
LIVE_WIDTH = 1280
LIVE_HEIGHT = 720

# Class names of the live monitor (ids 0-3) and of the batch reports.
LIVE_CLASSES = ["motorbike", "car", "bus", "container"]
BATCH_CLASSES = ["motorcycle", "car", "bus", "truck"]
LIVE_UNKNOWN = "other"

VALIDITY_EMPTY = "empty"
VALIDITY_OK = "ok"
VALIDITY_ERROR = "error"


def is_usable(o: Column) -> Column:
    """An object whose box is exactly four non-null numbers."""
    return o["box_state"] == BOX_OK


def usable_objects(objects: Column) -> Column:
    return F.filter(objects, is_usable)


def validity(objects: Column) -> Column:
    """'empty', 'error' or 'ok' the way the live monitor classifies a frame."""
    broken = F.exists(objects, lambda o: o["box_state"].isin(BOX_NULL_OBJECT, BOX_BAD))
    return (
        F.when(objects.isNull() | (F.size(objects) == 0), F.lit(VALIDITY_EMPTY))
        .when(broken, F.lit(VALIDITY_ERROR))
        .otherwise(F.lit(VALIDITY_OK))
    )


def error_reason(objects: Column, validity_col: Column) -> Column:
    return F.when(
        validity_col == VALIDITY_ERROR,
        F.when(F.exists(objects, lambda o: o["box_state"] == BOX_NULL_OBJECT), F.lit("null_object"))
        .otherwise(F.lit("bad_box")),
    )


def class_count(objects: Column, class_id: int) -> Column:
    """Usable boxes of one class; 0 for a null or empty list."""
    return F.coalesce(
        F.size(F.filter(objects, lambda o: is_usable(o) & (o["class_id"] == class_id))),
        F.lit(0),
    ).cast("int")


def live_class_name(class_id: Column) -> Column:
    names = F.create_map(*[x for i, n in enumerate(LIVE_CLASSES) for x in (F.lit(i), F.lit(n))])
    return F.coalesce(F.try_element_at(names, class_id), F.lit(LIVE_UNKNOWN))


def batch_class_name(class_id: Column) -> Column:
    names = F.create_map(*[x for i, n in enumerate(BATCH_CLASSES) for x in (F.lit(i), F.lit(n))])
    return F.try_element_at(names, class_id)


def pixel_centre_size(xc: Column, yc: Column, w: Column, h: Column) -> list[Column]:
    """Whole-pixel centre and size on the live frame, each truncated toward zero.

    The 32-bit inputs are widened to double first, so 0.35 gives 447, not 448.
    A value beyond the range of whole pixels gives NULL.
    """
    def trunc(x: Column, scale: int) -> Column:
        return (x.cast("double") * F.lit(float(scale))).try_cast("int")

    return [trunc(xc, LIVE_WIDTH), trunc(yc, LIVE_HEIGHT), trunc(w, LIVE_WIDTH), trunc(h, LIVE_HEIGHT)]


def object_pixels(o: Column) -> Column:
    """struct(class_id, cx, cy, area) of one object, for expressions over a whole frame."""
    b = o["bbox"]
    cx, cy, wp, hp = pixel_centre_size(b[0], b[1], b[2], b[3])
    return F.struct(
        o["class_id"].alias("class_id"), cx.alias("cx"), cy.alias("cy"),
        (wp.cast("long") * hp.cast("long")).alias("area"),
    )


def frame_box_pixels(objects: Column) -> Column:
    """Usable boxes of a frame in message order as struct(class_id, cx, cy, area)."""
    return F.transform(usable_objects(objects), object_pixels)


def corners(xc: Column, yc: Column, w: Column, h: Column,
            width: Column | float = float(LIVE_WIDTH),
            height: Column | float = float(LIVE_HEIGHT)) -> list[Column]:
    """Box corners x1, y1, x2, y2 in pixels of the batch path (no truncation or clipping)."""
    W = width if isinstance(width, Column) else F.lit(width)
    H = height if isinstance(height, Column) else F.lit(height)
    xc, yc, w, h = (c.cast("double") for c in (xc, yc, w, h))
    return [(xc - w / 2) * W, (yc - h / 2) * H, (xc + w / 2) * W, (yc + h / 2) * H]


def traffic_status(validity_col: Column, density_raw: Column) -> Column:
    """Status from the unrounded occupancy: > 0.5 JAMMED, > 0.25 CROWDED, else NORMAL."""
    return (
        F.when(validity_col == VALIDITY_ERROR, F.lit("ERROR"))
        .when(density_raw > 0.5, F.lit("JAMMED"))
        .when(density_raw > 0.25, F.lit("CROWDED"))
        .otherwise(F.lit("NORMAL"))
    )


def alert_message(status: Column, reason: Column) -> Column:
    return (
        F.when(status == "ERROR", F.concat(F.lit("Invalid frame: "), F.coalesce(reason, F.lit("bad_box"))))
        .when(status == "JAMMED", F.lit("Jammed!"))
        .when(status == "CROWDED", F.lit("Crowded!"))
    )


def indexed_usable_pixels(objects: Column) -> Column:
    """Usable boxes of a frame in message order as struct(obj_no, class_id, cx, cy, area)."""
    def one(o: Column, i: Column) -> Column:
        b = o["bbox"]
        cx, cy, wp, hp = pixel_centre_size(b[0], b[1], b[2], b[3])
        return F.when(is_usable(o), F.struct(
            i.alias("obj_no"), o["class_id"].alias("class_id"), cx.alias("cx"), cy.alias("cy"),
            (wp.cast("long") * hp.cast("long")).alias("area"),
        ))
    return F.array_compact(F.transform(objects, one))
