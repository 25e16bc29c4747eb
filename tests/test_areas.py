"""The spatial join against a plain ray test of every site and area, on invented shapes of very different sizes."""

from __future__ import annotations

import json

import numpy as np

from codeframe.plans import areas
from codeframe.sources.lake import SCHEMAS


def feature(i, kind, coordinates, file_id=1, crs="EPSG:4326", pop=1, text=None):
    geometry = text if text is not None else json.dumps({"type": kind, "coordinates": coordinates})
    return (file_id, "l", i, kind, None, pop, None, None, crs, geometry)


def inside(x, y, polygon):
    odd = False
    for ring in polygon:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1):
                odd = not odd
    return odd


def test_equals_a_plain_ray_test(spark, tmp_path):
    rng = np.random.default_rng(6)

    def star(x, y, size):
        turns = np.sort(rng.uniform(0, 2 * np.pi, int(rng.integers(3, 60))))
        far = rng.uniform(0.3, 1, len(turns)) * size
        ring = [[float(x + r * np.cos(t)), float(y + r * np.sin(t))] for t, r in zip(turns, far)]
        return ring + ring[:1]

    shapes, rows = {}, []
    for i in range(60):
        size = float(10 ** rng.uniform(-3, 2))
        x, y = rng.uniform(-20, 20, 2)
        polygon = [star(x, y, size)] + ([star(x, y, size / 4)] if i % 3 == 0 else [])  # every third with a hole
        shapes[i] = [polygon] if i % 4 else [polygon, [star(x + size / 2, y, size)]]
        rows.append(feature(i, "Polygon", polygon) if i % 4 else feature(i, "MultiPolygon", shapes[i]))
    points = [(1000 + i, *map(float, rng.uniform(-25, 25, 2))) for i in range(600)]
    points += [(2000 + i, shapes[i][0][0][0][0] + 1e-5, shapes[i][0][0][0][1]) for i in range(60)]  # close to a corner
    rows += [feature(i, "Point", [x, y], file_id=i % 3, pop=None if i % 2 else i) for i, x, y in points]
    rows += rows[:5] + rows[-5:]
    found = {r["feature_id"]: tuple(r[3:]) for r in areas.count_sites(spark.createDataFrame(rows, SCHEMAS["geo_features"]), str(tmp_path)).collect()}
    want = {}
    for i, polygons in shapes.items():
        held = [p for p, x, y in points if any(inside(x, y, polygon) for polygon in polygons)]
        people = [p for p in held if p % 2 == 0]
        want[i] = (len(held), len({p % 3 for p in held}), sum(people) if people else None)
    assert found == want and sum(w[0] for w in want.values()) > 500


def test_coordinate_systems_meet_and_bad_shapes_are_left_out(spark, tmp_path):
    square = [[[0, 0], [200_000, 0], [200_000, 200_000], [0, 200_000]]]  # metres, and not closed
    rows = [feature(1, "Polygon", square, crs="EPSG:3857"), feature(2, "Point", [1.0, 1.0]), feature(3, "Point", [1.0, 1.0], crs=None),
            feature(4, "Polygon", square, crs="EPSG:27700"), feature(5, "Point", None, text="{broken"), feature(6, "Point", None, text=None),
            feature(7, "LineString", [[0, 0], [1, 1]]), feature(8, "Polygon", [[[5, 5], [5, 5]]]), feature(9, "Point", [2.0, 1.0])]
    found = areas.count_sites(spark.createDataFrame(rows, SCHEMAS["geo_features"]), str(tmp_path)).collect()
    assert {r["feature_id"]: tuple(r[3:]) for r in found} == {1: (1, 1, 1), 8: (0, 0, None)}
    none = spark.createDataFrame([], SCHEMAS["geo_features"])
    assert areas.count_sites(none, str(tmp_path / "none")).count() == 0
