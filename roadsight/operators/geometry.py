"""Road geometry and ground calibration as Spark jobs.

* ``road_shape_catalog``: one row per labelled shape with its area.
* ``road_pixel_area``: live road size per camera, an exact count of frame
  pixels inside or on the camera's road shapes, by scanline.
* ``union_segments`` / ``road_union_area``: the exact union of a geometry's
  shapes as slab segments, and its area.
* ``camera_road_area``: both road sizes per camera with each path's default.
* ``box_road_overlap``: exact box-road intersection areas through the slab segments.
* ``calibration_check`` / ``ground_transforms`` / ``ground_positions``:
  pixel-to-ground projective transforms and box foot points on the ground.

Geometry and calibration tables are small dimensions. Where a derived
dimension is joined to fact rows it goes through ``dimension_join``, which
broadcasts only after counting the rows.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.functions import geometry as G
from roadsight.functions.boxes import LIVE_HEIGHT, LIVE_WIDTH
from roadsight.operators.joins import dimension_join

LIVE_DEFAULT_ROAD_PX = LIVE_WIDTH * LIVE_HEIGHT
BATCH_DEFAULT_ROAD_AREA = 1.0


def shape_rows(road_geometry: DataFrame) -> DataFrame:
    """geometry_id, shape_no (0-based), label, points, n_points."""
    return road_geometry.select(
        "geometry_id", F.posexplode("shapes").alias("shape_no", "shape")
    ).select(
        "geometry_id", F.col("shape_no").cast("int").alias("shape_no"),
        F.col("shape.label").alias("label"), F.col("shape.points").alias("points"),
        F.size("shape.points").cast("int").alias("n_points"),
    )


def road_shape_catalog(road_geometry: DataFrame) -> DataFrame:
    s = shape_rows(road_geometry)
    return s.select(
        "geometry_id", "shape_no", "label", "n_points",
        (F.col("n_points") >= 3).alias("batch_usable"),
        F.coalesce(F.col("label") == "road", F.lit(False)).alias("live_road"),
        G.polygon_area(F.col("points")).alias("area"),
    )


def polygon_edges(shapes: DataFrame, keys: list[str]) -> DataFrame:
    """One row per directed edge (vertex i to vertex i+1, wrapping) with x0, y0, x1, y1."""
    e = shapes.select(
        *keys, "points", F.explode(F.sequence(F.lit(0), F.col("n_points") - 1)).alias("edge_no")
    )
    p = F.get(F.col("points"), F.col("edge_no"))
    q = F.get(F.col("points"), F.pmod(F.col("edge_no") + 1, F.size("points")))
    return e.select(
        *keys, "edge_no",
        F.get(p, 0).alias("x0"), F.get(p, 1).alias("y0"),
        F.get(q, 0).alias("x1"), F.get(q, 1).alias("y1"),
    )


def _camera_geometry(cameras: DataFrame) -> DataFrame:
    return cameras.select("camera_id", "geometry_id")


def road_pixel_area(
    cameras: DataFrame,
    road_geometry: DataFrame,
    width: int = LIVE_WIDTH,
    height: int = LIVE_HEIGHT,
    default: int = LIVE_DEFAULT_ROAD_PX,
) -> DataFrame:
    """camera_id, road_px, defaulted: pixels of the live frame on the camera's road.

    Eligible shapes have at least 3 points and the label 'road' or the camera's
    own id. Vertices are truncated toward zero. A pixel (x, y) counts when it is
    inside (non-zero winding) or on the boundary of any eligible shape. Each
    scanline y is cut into closed x-intervals (interiors between winding
    crossings, plus boundary points and horizontal edges); the intervals of all
    shapes are merged and their integer points counted.
    """
    cams = _camera_geometry(cameras)
    shapes = shape_rows(road_geometry).where(F.col("n_points") >= 3)
    eligible = (cams.join(shapes, "geometry_id")
                .where((F.col("label") == "road") | (F.col("label") == F.col("camera_id")))
                .withColumn("points", F.transform(
                    "points", lambda p: F.array(F.get(p, 0).cast("long").cast("double"),
                                                F.get(p, 1).cast("long").cast("double")))))
    edges = polygon_edges(eligible, ["camera_id", "shape_no"])
    lo_y = F.greatest(F.least("y0", "y1"), F.lit(0.0))
    hi_y = F.least(F.greatest("y0", "y1"), F.lit(float(height - 1)))
    scan = edges.where(lo_y <= hi_y).select(
        "*", F.explode(F.sequence(lo_y.cast("long"), hi_y.cast("long"))).alias("y")
    ).withColumn("y", F.col("y").cast("double"))
    horizontal = F.col("y0") == F.col("y1")
    xc = (F.col("x0") * (F.col("y1") - F.col("y0")) + (F.col("y") - F.col("y0")) * (F.col("x1") - F.col("x0"))) / (
        F.col("y1") - F.col("y0"))
    boundary = scan.select(
        "camera_id", "y",
        F.when(horizontal, F.least("x0", "x1")).otherwise(xc).alias("a"),
        F.when(horizontal, F.greatest("x0", "x1")).otherwise(xc).alias("b"),
    )
    crossing = scan.where(
        ~horizontal & (F.col("y") >= F.least("y0", "y1")) & (F.col("y") < F.greatest("y0", "y1"))
    ).select("camera_id", "shape_no", "y", xc.alias("x"),
             F.signum(F.col("y1") - F.col("y0")).alias("dir"))
    w = Window.partitionBy("camera_id", "shape_no", "y").orderBy("x", "dir")
    interior = (crossing
                .withColumn("wind", F.sum("dir").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("nx", F.lead("x").over(w))
                .where((F.col("wind") != 0) & F.col("nx").isNotNull())
                .select("camera_id", "y", F.col("x").alias("a"), F.col("nx").alias("b")))
    ints = boundary.unionByName(interior).select(
        "camera_id", "y",
        F.greatest(F.ceil("a"), F.lit(0)).alias("lo"),
        F.least(F.floor("b"), F.lit(width - 1)).alias("hi"),
    ).where(F.col("lo") <= F.col("hi"))
    wu = Window.partitionBy("camera_id", "y").orderBy("lo", "hi")
    prev_max = F.max("hi").over(wu.rowsBetween(Window.unboundedPreceding, -1))
    counted = ints.withColumn(
        "new_px",
        F.greatest(F.lit(0), F.col("hi") - F.greatest(F.col("lo") - 1, F.coalesce(prev_max, F.lit(-1)))),
    ).groupBy("camera_id").agg(F.sum("new_px").alias("px"))
    has_shapes = eligible.select("camera_id").distinct().withColumn("has_shapes", F.lit(True))
    return (cams.join(has_shapes, "camera_id", "left").join(counted, "camera_id", "left")
            .select(
                "camera_id",
                F.when(F.col("has_shapes"), F.coalesce("px", F.lit(0)))
                .otherwise(F.lit(default)).cast("long").alias("road_px"),
                F.col("has_shapes").isNull().alias("defaulted"),
            ))


def union_segments(road_geometry: DataFrame) -> DataFrame:
    """Slab segments of the union of each geometry's shapes with at least 3 points.

    Columns: geometry_id, xa, xb, lo_a, lo_b, hi_a, hi_b. Within the strip
    xa <= x <= xb the union covers lo_a + lo_b*x <= y <= hi_a + hi_b*x.
    Strips are cut at every vertex and every edge crossing, so inside a strip
    no two edges cross and the covered part between two edges is exact.
    """
    shapes = shape_rows(road_geometry).where(F.col("n_points") >= 3)
    edges = polygon_edges(shapes, ["geometry_id", "shape_no"])
    e, f = edges.alias("e"), edges.alias("f")
    overlap_x = (F.greatest(F.least("e.x0", "e.x1"), F.least("f.x0", "f.x1"))
                 <= F.least(F.greatest("e.x0", "e.x1"), F.greatest("f.x0", "f.x1")))
    overlap_y = (F.greatest(F.least("e.y0", "e.y1"), F.least("f.y0", "f.y1"))
                 <= F.least(F.greatest("e.y0", "e.y1"), F.greatest("f.y0", "f.y1")))
    later = (F.col("e.shape_no") < F.col("f.shape_no")) | (
        (F.col("e.shape_no") == F.col("f.shape_no")) & (F.col("e.edge_no") < F.col("f.edge_no")))
    pairs = e.join(f, (F.col("e.geometry_id") == F.col("f.geometry_id")) & later & overlap_x & overlap_y)
    rx, ry = F.col("e.x1") - F.col("e.x0"), F.col("e.y1") - F.col("e.y0")
    sx, sy = F.col("f.x1") - F.col("f.x0"), F.col("f.y1") - F.col("f.y0")
    qx, qy = F.col("f.x0") - F.col("e.x0"), F.col("f.y0") - F.col("e.y0")
    den = rx * sy - ry * sx
    t = (qx * sy - qy * sx) / den
    u = (qx * ry - qy * rx) / den
    crossings = pairs.where((den != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)).select(
        F.col("e.geometry_id").alias("geometry_id"), (F.col("e.x0") + t * rx).alias("x"))
    breaks = edges.select("geometry_id", F.col("x0").alias("x")).unionByName(crossings).distinct()
    slabs = (breaks.withColumn("xb", F.lead("x").over(Window.partitionBy("geometry_id").orderBy("x")))
             .where(F.col("xb") > F.col("x")).select("geometry_id", F.col("x").alias("xa"), "xb"))
    sloped = edges.where(F.col("x0") != F.col("x1")).select(
        "geometry_id", "shape_no",
        ((F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0"))).alias("b"),
        "x0", "y0", "x1",
    ).withColumn("a", F.col("y0") - F.col("b") * F.col("x0"))
    span = sloped.join(slabs, "geometry_id").where(
        (F.least("x0", "x1") <= F.col("xa")) & (F.greatest("x0", "x1") >= F.col("xb"))
    ).select(
        "geometry_id", "xa", "xb", "shape_no", "a", "b",
        (F.col("a") + F.col("b") * (F.col("xa") + F.col("xb")) / 2).alias("ym"),
        F.signum(F.col("x1") - F.col("x0")).alias("dir"),
    )
    ws = Window.partitionBy("geometry_id", "xa", "shape_no").orderBy("ym", "dir")
    inside = (span
              .withColumn("wind", F.sum("dir").over(ws.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("nxt", F.lead(F.struct("ym", "a", "b")).over(ws))
              .where((F.col("wind") != 0) & F.col("nxt").isNotNull())
              .select("geometry_id", "xa", "xb",
                      F.col("ym").alias("lo_ym"), F.col("a").alias("lo_a"), F.col("b").alias("lo_b"),
                      F.col("nxt.ym").alias("hi_ym"), F.col("nxt.a").alias("hi_a"),
                      F.col("nxt.b").alias("hi_b")))
    wm = Window.partitionBy("geometry_id", "xa").orderBy("lo_ym", "hi_ym")
    prev_hi = F.max("hi_ym").over(wm.rowsBetween(Window.unboundedPreceding, -1))
    merged = (inside
              .withColumn("start", F.when(prev_hi.isNull() | (F.col("lo_ym") > prev_hi), 1).otherwise(0))
              .withColumn("grp", F.sum("start").over(wm.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("geometry_id", "xa", "xb", "grp")
              .agg(F.min_by(F.struct("lo_a", "lo_b"), "lo_ym").alias("lo"),
                   F.max_by(F.struct("hi_a", "hi_b"), "hi_ym").alias("hi")))
    return merged.select("geometry_id", "xa", "xb", "lo.lo_a", "lo.lo_b", "hi.hi_a", "hi.hi_b")


def segment_area() -> Column:
    """Area of one slab segment (the covered height is linear in x, so the midpoint is exact)."""
    xm = (F.col("xa") + F.col("xb")) / 2
    return (F.col("xb") - F.col("xa")) * (
        (F.col("hi_a") + F.col("hi_b") * xm) - (F.col("lo_a") + F.col("lo_b") * xm))


def road_union_area(road_geometry: DataFrame) -> DataFrame:
    """geometry_id, n_shapes, union_area for every geometry (0.0 without usable shapes)."""
    shapes = shape_rows(road_geometry).where(F.col("n_points") >= 3)
    n = shapes.groupBy("geometry_id").agg(F.count("*").cast("int").alias("n_shapes"))
    area = union_segments(road_geometry).groupBy("geometry_id").agg(
        F.sum(segment_area()).alias("union_area"))
    return (road_geometry.select("geometry_id").join(n, "geometry_id", "left").join(area, "geometry_id", "left")
            .select("geometry_id", F.coalesce("n_shapes", F.lit(0)).alias("n_shapes"),
                    F.coalesce("union_area", F.lit(0.0)).alias("union_area")))


def camera_road_area(cameras: DataFrame, road_geometry: DataFrame) -> DataFrame:
    """camera_id, geometry_id, live_area, batch_area for every registered camera."""
    live = road_pixel_area(cameras, road_geometry)
    batch = road_union_area(road_geometry).withColumn("known", F.lit(True))
    return (_camera_geometry(cameras).join(live, "camera_id", "left")
            .join(batch, "geometry_id", "left")
            .select("camera_id", "geometry_id", F.col("road_px").alias("live_area"),
                    F.when(F.col("known"), F.col("union_area"))
                    .otherwise(F.lit(BATCH_DEFAULT_ROAD_AREA)).alias("batch_area")))


SEGMENT_FIELDS = ["xa", "xb", "lo_a", "lo_b", "hi_a", "hi_b"]


def camera_segments(cameras: DataFrame, road_geometry: DataFrame) -> DataFrame:
    """camera_id, segments: the slab segments of each registered camera's road union."""
    per_geo = union_segments(road_geometry).groupBy("geometry_id").agg(
        F.collect_list(F.struct(*SEGMENT_FIELDS)).alias("segments"))
    return _camera_geometry(cameras).join(per_geo, "geometry_id").select("camera_id", "segments")


def box_road_overlap(boxes: DataFrame, cameras: DataFrame, road_geometry: DataFrame) -> DataFrame:
    """Add overlap_area to rows with camera_id, x1, y1, x2, y2 (exact rectangle-road area)."""
    segs = camera_segments(cameras, road_geometry)
    out = dimension_join(boxes, segs, "camera_id")
    return out.withColumn(
        "overlap_area",
        G.rect_union_overlap(F.col("segments"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")),
    ).drop("segments")


# ---------------------------------------------------------------- calibration

def _collinear(p: Column, q: Column, r: Column, tol: float = 1e-9) -> Column:
    cross = (q["x"] - p["x"]) * (r["y"] - p["y"]) - (q["y"] - p["y"]) * (r["x"] - p["x"])
    scale = F.greatest(F.lit(1.0), F.abs(q["x"] - p["x"]) + F.abs(q["y"] - p["y"]),
                       F.abs(r["x"] - p["x"]) + F.abs(r["y"] - p["y"]))
    return F.abs(cross) <= F.lit(tol) * scale * scale


def _any_three_collinear(pts: Column) -> Column:
    a, b, c, d = (F.get(pts, i) for i in range(4))
    return _collinear(a, b, c) | _collinear(a, b, d) | _collinear(a, c, d) | _collinear(b, c, d)


def calibration_check(calibration: DataFrame) -> DataFrame:
    """calib_id, n_points, usable: 4 distinct points, no three collinear on either side."""
    counts = calibration.groupBy("calib_id").agg(
        F.count("*").cast("int").alias("n_points"),
        F.count_distinct("point_no").alias("n_distinct"),
    )
    four = counts.where((F.col("n_points") == 4) & (F.col("n_distinct") == 4)).select("calib_id")
    pts = calibration.join(four, "calib_id").groupBy("calib_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "point_no",
            F.struct(F.col("pixel_u").alias("x"), F.col("pixel_v").alias("y")).alias("px"),
            F.struct(F.col("ground_x_m").alias("x"), F.col("ground_y_m").alias("y")).alias("gd"),
        ))).alias("pts"))
    shape_ok = pts.select(
        "calib_id",
        (~_any_three_collinear(F.transform("pts", lambda p: p["px"]))
         & ~_any_three_collinear(F.transform("pts", lambda p: p["gd"]))).alias("ok"))
    return counts.join(shape_ok, "calib_id", "left").select(
        "calib_id", "n_points", F.coalesce("ok", F.lit(False)).alias("usable"))


H_SCHEMA = "calib_id string, h11 double, h12 double, h13 double, h21 double, h22 double, " \
           "h23 double, h31 double, h32 double, h33 double"


H_SCHEMA_COLUMNS = [c.split()[0] for c in H_SCHEMA.split(", ")]


def _determinant(a: list, b: list, c: list) -> Fraction:
    return (a[0] * (b[1] * c[2] - b[2] * c[1]) - b[0] * (a[1] * c[2] - a[2] * c[1]) + c[0] * (a[1] * b[2] - a[2] * b[1]))


def _frame_of(points: list[list]) -> list[list]:
    """The first three of four points in homogeneous form, each scaled so that they add up to a multiple of the fourth."""
    a, b, c, d = points
    scales = _determinant(d, b, c), _determinant(a, d, c), _determinant(a, b, d)
    return [[scale * x for x in point] for scale, point in zip(scales, points)]


def _solve_transform(pdf: pd.DataFrame) -> pd.DataFrame:
    """Projective transform through four point pairs, in exact fractions, so that the horizon may lie anywhere."""
    pixels, ground = ([[Fraction(x), Fraction(y), Fraction(1)] for x, y in pdf[list(columns)].itertuples(index=False)]
                      for columns in (("pixel_u", "pixel_v"), ("ground_x_m", "ground_y_m")))
    (a, b, c), onto = _frame_of(pixels), _frame_of(ground)
    # the rows of the inverse of [a b c], up to a common factor
    inverse = [[p[1] * q[2] - p[2] * q[1], p[2] * q[0] - p[0] * q[2], p[0] * q[1] - p[1] * q[0]] for p, q in ((b, c), (c, a), (a, b))]
    h = [sum(onto[k][i] * inverse[k][j] for k in range(3)) for i in range(3) for j in range(3)]
    largest = max(map(abs, h))
    return pd.DataFrame([[pdf["calib_id"].iloc[0], *[float(x / largest) for x in h]]], columns=H_SCHEMA_COLUMNS)


def ground_transforms(calibration: DataFrame) -> DataFrame:
    """calib_id and h11..h33 for every usable calibration.

    The calibration table is a small dimension (a handful of rows per id); each
    id's transform is solved in one pandas group.
    """
    usable = calibration_check(calibration).where("usable").select("calib_id")
    return (calibration.join(usable, "calib_id")
            .groupBy("calib_id").applyInPandas(_solve_transform, H_SCHEMA))


def camera_calibration_ids(cameras: DataFrame, calibration: DataFrame,
                           default_id: str = "default") -> DataFrame:
    """camera_id, calib_key: the camera's own calibration id when it is usable, else the default."""
    own = calibration_check(calibration).where("usable").select(
        F.col("calib_id").alias("geometry_id"), F.lit(True).alias("own_usable"))
    return _camera_geometry(cameras).join(own, "geometry_id", "left").select(
        "camera_id",
        F.when(F.col("own_usable"), F.col("geometry_id")).otherwise(F.lit(default_id)).alias("calib_key"),
    )


def ground_positions(boxes: DataFrame, cameras: DataFrame, calibration: DataFrame,
                     default_id: str = "default") -> DataFrame:
    """Add calib_id, world_x, world_y to rows with camera_id, x1, x2, y2.

    The foot point ((x1 + x2) / 2, y2) is mapped with the camera's transform;
    cameras missing from the registry use the default calibration. Both
    coordinates are NULL on the horizon or when no usable transform exists.
    """
    keys = camera_calibration_ids(cameras, calibration, default_id)
    tr = ground_transforms(calibration).select(
        F.col("calib_id").alias("calib_key"),
        F.struct(*[c for c in H_SCHEMA_COLUMNS if c != "calib_id"]).alias("_h"))
    out = dimension_join(boxes, keys, "camera_id")
    out = out.withColumn("calib_key", F.coalesce("calib_key", F.lit(default_id)))
    out = dimension_join(out, tr, "calib_key")
    u = (F.col("x1") + F.col("x2")) / 2
    x, y = G.project(F.col("_h"), u, F.col("y2"))
    return out.select(
        *[c for c in out.columns if c not in ("calib_key", "_h")],
        F.when(F.col("_h").isNotNull(), F.col("calib_key")).alias("calib_id"),
        x.alias("world_x"), y.alias("world_y"),
    )
