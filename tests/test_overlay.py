"""Road shares of grid cells and districts, checked against brute-force sampling."""

import math

import pytest
from pyspark.sql import functions as F

from roadflow.operators import layers, overlay

from helpers import line, regions_df, roads_df


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


# Made-up districts: a concave "C", a square with a hole, the enclave filling
# that hole, and a two-part district; "b" shares its left border with "a".
REGIONS = [
    ("a", [[ring((0, 0), (300, 0), (300, 100), (100, 100), (100, 200), (300, 200), (300, 300), (0, 300))]]),
    ("b", [[ring((300, 0), (600, 0), (600, 300), (300, 300)), ring((400, 100), (500, 100), (500, 200), (400, 200))]]),
    ("c", [[ring((400, 100), (500, 100), (500, 200), (400, 200))]]),
    ("d", [[ring((700, 0), (800, 0), (800, 100), (700, 100))], [ring((700, 200), (800, 200), (800, 300), (700, 300))]]),
]

ROADS = [
    (1, line([(-50, 150), (850, 150)])),                  # crosses everything horizontally
    (2, line([(300, -20), (300, 320)])),                  # runs along the shared a|b border
    (3, line([(50, 50), (750, 250)])),                    # diagonal
    (4, line([(650, 50), (650, 250)])),                   # outside every district
    (5, line([(20, 20), (80, 20)], [(450, 150), (460, 160)])),  # two parts
    (6, line([(10, 10), (10, 10)])),                      # zero length
]


def _inside(px, py, polys):
    for poly in polys:
        crossings = 0
        for r in poly:
            for a, b in zip(r[:-1], r[1:]):
                if (a["y"] > py) != (b["y"] > py):
                    x = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
                    if px < x:
                        crossings += 1
        if crossings % 2:
            return True
    return False


def _on_edge(px, py, polys):
    for poly in polys:
        for r in poly:
            for a, b in zip(r[:-1], r[1:]):
                ex, ey = b["x"] - a["x"], b["y"] - a["y"]
                t = max(0, min(1, ((px - a["x"]) * ex + (py - a["y"]) * ey) / (ex * ex + ey * ey)))
                if math.hypot(px - a["x"] - t * ex, py - a["y"] - t * ey) < 1e-6:
                    return True
    return False


def brute_force(n=4000):
    out = {}
    for rid, g in ROADS:
        total = sum(math.hypot(b["x"] - a["x"], b["y"] - a["y"]) for p in g for a, b in zip(p[:-1], p[1:]))
        if total == 0:
            continue
        for p in g:
            for a, b in zip(p[:-1], p[1:]):
                seg = math.hypot(b["x"] - a["x"], b["y"] - a["y"])
                for k in range(n):
                    t = (k + 0.5) / n
                    px, py = a["x"] + t * (b["x"] - a["x"]), a["y"] + t * (b["y"] - a["y"])
                    owner = None
                    for rid2, polys in sorted(REGIONS):
                        if _on_edge(px, py, polys) or _inside(px, py, polys):
                            owner = rid2
                            break
                    if owner:
                        out[(rid, owner)] = out.get((rid, owner), 0.0) + seg / n
        for key in [k for k in out if k[0] == rid]:
            out[key] = out[key] / total
    return out


def test_grid_shares_sum_to_one_and_border_rule(spark):
    rows = [(rid, None, None, g) for rid, g in ROADS] + [(7, None, None, line([(200, 0), (200, 300)]))]
    roads = roads_df(spark, rows)
    spec = layers.GridSpec(x_min=-50.0, y_min=-20.0, width=250.0, length=100.0, nx=4, ny=4)
    shares = overlay.road_grid_shares(roads, spec, tm=None)
    sums = {r.road_id: r.s for r in shares.groupBy("road_id").agg(F.sum("ratio").alias("s")).collect()}
    assert all(abs(v - 1) < 1e-9 for v in sums.values())
    assert 6 not in sums
    # Road 7 lies on x = 200, the border between columns 0 and 1: it belongs to column 1.
    cols = {(r.grid_id - 1) // spec.ny for r in shares.where("road_id = 7").collect()}
    assert cols == {1}


def test_grid_cells_numbering(spark):
    spec = layers.GridSpec(x_min=0.0, y_min=0.0, width=10.0, length=5.0, nx=3, ny=2)
    cells = {r.grid_id: (r.ix, r.iy, r.x0, r.y0) for r in layers.grid_cells(spark, spec).collect()}
    assert len(cells) == 6 and cells[1] == (0, 0, 0.0, 0.0) and cells[2] == (0, 1, 0.0, 5.0) and cells[3] == (1, 0, 10.0, 0.0)


def test_lengths_areas_and_validation(spark):
    regions = regions_df(spark, REGIONS)
    from roadflow.functions.geometry import polygons_area
    areas = {r.region_id: r.a for r in regions.select("region_id", polygons_area(F.col("geometry")).alias("a")).collect()}
    assert areas == pytest.approx({"a": 70000.0, "b": 80000.0, "c": 10000.0, "d": 20000.0})
    roads = roads_df(spark, [(rid, None, None, g) for rid, g in ROADS] + [(8, None, None, None)])
    from roadflow.functions.geometry import line_length
    lens = {r.road_id: r.l for r in roads.select("road_id", line_length(F.col("geometry")).alias("l")).collect()}
    assert lens[5] == pytest.approx(60 + math.hypot(10, 10)) and lens[6] == 0.0 and lens[8] == 0.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grid_shares_cover_every_road_on_the_tables(spark, data_dir, scale):
    from roadflow.plans import emission_maps
    root = f"{data_dir}/{scale}"
    shares = emission_maps.road_grid_shares(spark, root)
    sums = {r.road_id: r.s for r in shares.groupBy("road_id").agg(F.sum("ratio").alias("s")).collect()}
    lengths = {r.road_id: r.length_m for r in emission_maps.road_lengths(spark, root).collect()}
    assert {k for k, v in lengths.items() if v > 0} == set(sums)
    assert all(abs(v - 1) < 1e-9 for v in sums.values())
    regions = emission_maps.road_region_shares(spark, root)
    rs = {r.road_id: r.s for r in regions.groupBy("road_id").agg(F.sum("ratio").alias("s")).collect()}
    assert all(v <= 1 + 1e-9 for v in rs.values())


def test_region_shares_match_sampling_on_the_tables(spark, sf0001):
    from roadflow.functions.projection import project_line, project_polygons
    from roadflow.plans import emission_maps
    from roadflow.sources.tables import read_table
    got = {(r.road_id, r.region_id): r.ratio for r in emission_maps.road_region_shares(spark, sf0001).collect()}
    regions = read_table(spark, sf0001, "regions").select("region_id", project_polygons(F.col("geometry")).alias("g")).collect()
    polys = sorted((r.region_id, [[[(v.x, v.y) for v in ring] for ring in poly] for poly in r.g]) for r in regions)

    def inside(px, py, rings):
        c = False
        for ring in rings:
            for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:]):
                if (y0 > py) != (y1 > py) and px < x0 + (py - y0) * (x1 - x0) / (y1 - y0):
                    c = not c
        return c

    want = {}
    for r in read_table(spark, sf0001, "roads").select("road_id", project_line(F.col("geometry")).alias("g")).collect():
        segs = [(a, c) for part in (r.g or []) for a, c in zip(part[:-1], part[1:])]
        total = sum(((c.x - a.x) ** 2 + (c.y - a.y) ** 2) ** 0.5 for a, c in segs)
        if total == 0:
            continue
        for a, c in segs:
            seg = ((c.x - a.x) ** 2 + (c.y - a.y) ** 2) ** 0.5
            n = max(1, int(seg / 5))
            for k in range(n):
                t = (k + 0.5) / n
                px, py = a.x + t * (c.x - a.x), a.y + t * (c.y - a.y)
                owner = next((rid for rid, pl in polys if any(inside(px, py, rings) for rings in pl)), None)
                if owner:
                    want[(r.road_id, owner)] = want.get((r.road_id, owner), 0.0) + seg / n / total
    for k in set(got) | set(want):
        assert got.get(k, 0.0) == pytest.approx(want.get(k, 0.0), abs=5e-3), k
