"""Road geometry against brute force: lattice counts, union areas, box overlaps."""

import numpy as np
import pytest
from pyspark.sql import Row

from roadsight.operators import geometry as GE

GEOM_SCHEMA = "geometry_id string, source_file string, shapes array<struct<label:string,points:array<array<double>>>>"
CAM_SCHEMA = "camera_id string, geometry_id string, registered_at timestamp"


def shapes_df(spark, geoms):
    return spark.createDataFrame(
        [Row(geometry_id=g, source_file=f"{g}.json",
             shapes=[Row(label=l, points=[list(map(float, p)) for p in pts]) for l, pts in shapes])
         for g, shapes in geoms.items()], GEOM_SCHEMA)


def winding(px, py, poly):
    """Non-zero winding number of points (px, py) in a polygon, vectorised."""
    w = np.zeros(px.shape, dtype=int)
    n = len(poly)
    for i in range(n):
        (x0, y0), (x1, y1) = poly[i], poly[(i + 1) % n]
        cross = (x1 - x0) * (py - y0) - (px - x0) * (y1 - y0)
        up = (y0 <= py) & (y1 > py) & (cross > 0)
        down = (y0 > py) & (y1 <= py) & (cross < 0)
        w += up.astype(int) - down.astype(int)
    return w


def on_boundary(px, py, poly):
    hit = np.zeros(px.shape, dtype=bool)
    n = len(poly)
    for i in range(n):
        (x0, y0), (x1, y1) = poly[i], poly[(i + 1) % n]
        cross = (x1 - x0) * (py - y0) - (px - x0) * (y1 - y0)
        within = (np.minimum(x0, x1) <= px) & (px <= np.maximum(x0, x1)) & (np.minimum(y0, y1) <= py) & (
            py <= np.maximum(y0, y1))
        hit |= (cross == 0) & within
    return hit


def brute_pixels(polys, width=1280, height=720):
    py, px = np.mgrid[0:height, 0:width]
    inside = np.zeros(px.shape, dtype=bool)
    for poly in polys:
        poly = [(int(x), int(y)) for x, y in poly]
        inside |= (winding(px, py, poly) != 0) | on_boundary(px, py, poly)
    return int(inside.sum())


GEOMS = {
    "tri": [("road", [(630, 150.5), (1250.5, 710.5), (30, 710.5)])],
    "two": [("road", [(180, 230.5), (720.5, 230), (720, 610.5), (180.5, 610.5)]),
            ("cam_a", [(480, 230), (1010, 230), (1010.5, 610.5), (480.5, 610.5)])],
    "concave": [("road", [(150.5, 210.5), (1130.5, 210.5), (1130, 410), (650.5, 410.5), (650.5, 690.5),
                          (150.5, 690.5)]), ("sidewalk", [(0, 0), (100, 0), (100, 100)])],
    "outside": [("road", [(-40, 300), (1320.5, 300.5), (1320, 760.5), (-40, 760)])],
    "slanted": [("road", [(640.5, 100.5), (1200.5, 380.5), (640, 700.5), (80.5, 380.5)]),
                ("road", [(0.5, 420.5), (1280, 420.5), (1280.5, 560), (0, 560)])],
    "empty": [],
}


def camera_for(g):
    return "cam_a" if g == "two" else f"cam_{g}"


def test_road_pixel_area_matches_lattice_count(spark):
    cams = spark.createDataFrame([Row(camera_id=camera_for(g), geometry_id=g, registered_at=None) for g in GEOMS]
                                 + [Row(camera_id="cam_none", geometry_id=None, registered_at=None),
                                    Row(camera_id="cam_gone", geometry_id="absent", registered_at=None)],
                                 CAM_SCHEMA)
    got = {r.camera_id: (r.road_px, r.defaulted) for r in GE.road_pixel_area(cams, shapes_df(spark, GEOMS)).collect()}
    for g, shapes in GEOMS.items():
        cam = camera_for(g)
        eligible = [pts for label, pts in shapes if len(pts) >= 3 and label in ("road", cam)]
        if not eligible:
            assert got[cam] == (921600, True)
        else:
            assert got[cam] == (brute_pixels(eligible), False), g
    assert got["cam_none"] == (921600, True) and got["cam_gone"] == (921600, True)


def rect(x1, y1, x2, y2):
    return [(x1, y1), (x2, y1), (x2, y2), (x1, y2)]


def test_union_area_and_box_overlap(spark):
    geoms = {
        "overlap": [("road", rect(0, 0, 10, 10)), ("x", rect(5, 5, 15, 15))],
        "nested": [("road", rect(0, 0, 10, 10)), ("road", rect(2, 2, 4, 4))],
        "concave": [("road", [(0, 0), (10, 0), (10, 10), (5, 10), (5, 5), (0, 5)])],
        "cw_tri": [("road", [(0, 0), (0, 10), (10, 0)])],
        "short": [("road", [(0, 0), (5, 5)])],
        "none": [],
    }
    rg = shapes_df(spark, geoms)
    area = {r.geometry_id: (r.n_shapes, r.union_area) for r in GE.road_union_area(rg).collect()}
    assert area["overlap"] == (2, pytest.approx(175.0))
    assert area["nested"][1] == pytest.approx(100.0)
    assert area["concave"][1] == pytest.approx(75.0)
    assert area["cw_tri"][1] == pytest.approx(50.0)
    assert area["short"] == (0, 0.0) and area["none"] == (0, 0.0)

    cams = spark.createDataFrame([Row(camera_id=g, geometry_id=g, registered_at=None) for g in geoms], CAM_SCHEMA)
    boxes = [("overlap", 8, 8, 12, 12, 16.0), ("overlap", -5, -5, 20, 20, 175.0), ("overlap", 3, 3, 3, 9, 0.0),
             ("concave", 0, 0, 10, 10, 75.0), ("concave", 4, 4, 6, 6, 3.0), ("cw_tri", 0, 0, 5, 5, 25.0),
             ("cw_tri", 5, 0, 10, 5, 12.5), ("none", 0, 0, 5, 5, 0.0), ("missing", 0, 0, 5, 5, 0.0)]
    df = spark.createDataFrame([Row(camera_id=c, x1=float(a), y1=float(b), x2=float(cc), y2=float(d), want=w)
                                for c, a, b, cc, d, w in boxes])
    out = GE.box_road_overlap(df, cams, rg).collect()
    for r in out:
        assert r.overlap_area == pytest.approx(r.want, abs=1e-9), r


def test_homography_maps_calibration_points(spark):
    cal = spark.createDataFrame([
        Row(calib_id="default", point_no=i + 1, pixel_u=u, pixel_v=v, ground_x_m=x, ground_y_m=y)
        for i, (u, v, x, y) in enumerate([(120.0, 640.0, -3.2, 7.0), (1160.0, 640.0, 3.2, 7.0),
                                          (470.0, 330.0, -1.4, 26.0), (810.0, 330.0, 1.4, 26.0)])]
        + [Row(calib_id="line", point_no=i + 1, pixel_u=float(i), pixel_v=float(i), ground_x_m=0.0,
               ground_y_m=float(i)) for i in range(4)]
        + [Row(calib_id="three", point_no=i + 1, pixel_u=float(i), pixel_v=0.0, ground_x_m=0.0, ground_y_m=0.0)
           for i in range(3)])
    check = {r.calib_id: (r.n_points, r.usable) for r in GE.calibration_check(cal).collect()}
    assert check == {"default": (4, True), "line": (4, False), "three": (3, False)}
    cams = spark.createDataFrame([Row(camera_id="c", geometry_id="line", registered_at=None)], CAM_SCHEMA)
    # boxes whose foot points are the calibration pixels
    boxes = spark.createDataFrame([Row(camera_id=c, x1=u - 5, x2=u + 5, y2=v, gx=x, gy=y)
                                   for c in ("c", "unknown")
                                   for u, v, x, y in [(120.0, 640.0, -3.2, 7.0), (810.0, 330.0, 1.4, 26.0)]])
    for r in GE.ground_positions(boxes, cams, cal).collect():
        assert r.calib_id == "default"
        assert r.world_x == pytest.approx(r.gx, abs=1e-9) and r.world_y == pytest.approx(r.gy, abs=1e-9)
