"""Polygon and projection expressions.

Polygons are ``array<array<double>>`` of ``[x, y]`` vertices, closed
implicitly. Road unions are represented by *slab segments*: for a vertical
strip ``xa <= x <= xb`` the covered part of the strip lies between a lower
line ``lo_a + lo_b * x`` and an upper line ``hi_a + hi_b * x``. Integrals over
those segments give exact areas with plain arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shoelace(points: Column) -> Column:
    """Signed shoelace area of a polygon given by its vertex list."""
    n = F.size(points)

    def term(acc: Column, i: Column) -> Column:
        p = F.get(points, i)
        q = F.get(points, F.pmod(i + 1, n))
        return acc + (F.get(p, 0) * F.get(q, 1) - F.get(q, 0) * F.get(p, 1))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term) / 2.0


def polygon_area(points: Column) -> Column:
    """Absolute shoelace area; 0.0 for fewer than 3 points."""
    return F.when(F.size(points) >= 3, F.abs(shoelace(points))).otherwise(F.lit(0.0))


def _clamped_integral(a: Column, b: Column, l: Column, r: Column, y1: Column, y2: Column) -> Column:
    """Integral over x in [l, r] of clamp(a + b*x, y1, y2) - y1 (requires r >= l)."""
    yl = a + b * l
    yr = a + b * r

    def G(t: Column) -> Column:
        return (F.pow(F.greatest(t - y1, F.lit(0.0)), 2) - F.pow(F.greatest(t - y2, F.lit(0.0)), 2)) / 2.0

    flat = (r - l) * (F.least(F.greatest(yl, y1), y2) - y1)
    sloped = (r - l) * (G(yr) - G(yl)) / (yr - yl)
    return F.when(F.abs(yr - yl) < 1e-12, flat).otherwise(sloped)


def rect_segment_overlap(seg: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Area of rectangle [x1,x2]x[y1,y2] inside one slab segment."""
    l = F.greatest(seg["xa"], x1)
    r = F.least(seg["xb"], x2)
    inside = _clamped_integral(seg["hi_a"], seg["hi_b"], l, r, y1, y2) - _clamped_integral(
        seg["lo_a"], seg["lo_b"], l, r, y1, y2
    )
    return F.when(r > l, inside).otherwise(F.lit(0.0))


def rect_union_overlap(segments: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Area of rectangle [x1,x2]x[y1,y2] inside a road union given as slab segments.

    0.0 when the rectangle has no positive area or there are no segments.
    """
    # only segments whose strip meets [x1, x2] contribute
    near = F.filter(segments, lambda s: (s["xa"] < x2) & (s["xb"] > x1))
    total = F.coalesce(F.aggregate(
        near, F.lit(0.0), lambda acc, s: acc + rect_segment_overlap(s, x1, y1, x2, y2)), F.lit(0.0))
    # rounding in the sum must not make the overlap larger than the rectangle
    inside = F.least(F.greatest(total, F.lit(0.0)), (x2 - x1) * (y2 - y1))
    return F.when((x2 > x1) & (y2 > y1), inside).otherwise(F.lit(0.0))


def project(h: Column, u: Column, v: Column) -> tuple[Column, Column]:
    """Apply a plane projective transform ``h`` (struct h11..h33) to pixel (u, v).

    Both results are NULL on the horizon (zero denominator) or without a transform.
    """
    den = h["h31"] * u + h["h32"] * v + h["h33"]
    ok = F.abs(den) > 1e-12
    x = F.when(ok, (h["h11"] * u + h["h12"] * v + h["h13"]) / den)
    y = F.when(ok, (h["h21"] * u + h["h22"] * v + h["h23"]) / den)
    return x, y
