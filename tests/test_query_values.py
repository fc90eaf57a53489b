"""Results of whole jobs, compared with values that plain Python works out from the same tables."""

import json
import math
import struct
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from roadflow.plans import cameras, deliveries, emission_maps, ingest, traffic_tables

PAD = " \t\n\r\x0b\x0c　"
RANKS = {"rd00": 6, "rd01": 5, "rd02": 4, "rd03": 3, "rd04": 2, "rd05": 1}
TYPES = {6: "高速公路", 5: "国道", 4: "都市高速环线", 3: "省道", 2: "县道", 1: "乡镇道路", 0: "0"}


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct(rows):
    return [dict(r) for r in {tuple(r.items()) for r in rows}]


def name_of(text):
    return (text or "").strip(PAD) or None


def type_of(road):
    return TYPES[RANKS.get(road["road_class"], 0)]


def metres(a, b):
    """Distance of two near points on the ellipsoid, from its radii of curvature."""
    lat, e2 = math.radians((a["y"] + b["y"]) / 2), 0.00669438
    w = 1 - e2 * math.sin(lat) ** 2
    north = math.radians(b["y"] - a["y"]) * 6378137 * (1 - e2) / w**1.5
    east = math.radians(b["x"] - a["x"]) * 6378137 / math.sqrt(w) * math.cos(lat)
    return math.hypot(north, east)


def length(geometry):
    return sum(metres(a, b) for part in geometry or [] for a, b in zip(part, part[1:]))


def plain(geometry):
    return [[(v["x"], v["y"]) for v in part] for part in geometry or []]


def successes(root):
    """The last reply of each address, where it is a success."""
    last = {}
    for r in sorted(table(root, "geocode_replies"), key=lambda r: (r["requested_at"], r["request_id"])):
        last[name_of(r["address"])] = r
    found = {}
    for address, r in last.items():
        try:
            body = json.loads(r["body"] or "")
            result = body["result"]
            values = [result["location"]["lng"], result["location"]["lat"], *[result[k] for k in ("precise", "confidence", "comprehension", "level")]]
        except (ValueError, KeyError, TypeError):
            continue
        if r["status_code"] == 200 and body["status"] == 0 and None not in values:
            found[address] = values
    return found


def test_camera_names_have_their_last_good_reply(spark, sf0001):
    got = {r["address"]: r for r in cameras.geocode_camera_names(spark, sf0001).collect()}
    assert set(got) == {name_of(r["camera_name"]) for r in table(sf0001, "camera_counts")} - {None}
    good = successes(sf0001)
    assert set(good) & set(got)
    for address, r in got.items():
        assert [r[c] for c in ("lng_bd", "lat_bd", "precise", "confidence", "comprehension", "level")] == good.get(address, [None] * 6)
        assert (r["lng_wgs"] is None) == (address not in good)


def test_displacement_is_the_distance_between_both_positions(spark, sf0001):
    places = {r["address"]: r for r in cameras.geocode_camera_names(spark, sf0001).collect() if r["lng_wgs"] is not None}
    got = {r["camera_id"]: r["distance_m"] for r in cameras.geocode_displacement(spark, sf0001).collect()}
    sites = [s for s in table(sf0001, "camera_sites") if None not in (s["lng"], s["lat"]) and name_of(s["camera_name"]) in places]
    assert set(got) == {s["camera_id"] for s in sites}
    for s in sites:
        p = places[name_of(s["camera_name"])]
        a, b = math.radians(p["lat_wgs"]), math.radians(s["lat"])
        half = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(s["lng"] - p["lng_wgs"]) / 2) ** 2
        assert got[s["camera_id"]] == pytest.approx(2 * 6371000 * math.asin(math.sqrt(half)), rel=1e-3, abs=0.2)


def test_coverage_counts_matched_roads(spark, sf001):
    matched = Counter(r["road_id"] for r in cameras.match_cameras_to_roads(spark, sf001).collect() if r["road_id"] is not None)
    want = defaultdict(lambda: [0, 0, 0])
    for r in table(sf001, "roads"):
        per = want[type_of(r)]
        per[0] += 1
        per[1] += r["road_id"] in matched
        per[2] += matched[r["road_id"]]
    got = {r["road_type"]: r for r in cameras.camera_coverage_by_road_class(spark, sf001).collect()}
    assert {t: [r["roads"], r["matched_roads"], r["cameras"]] for t, r in got.items()} == dict(want)
    assert all(r["coverage"] == pytest.approx(r["matched_roads"] / r["roads"]) for r in got.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_road_layer_checks(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    key = lambda r: repr((r["road_id"], r["road_name"], r["n_parts"], r["n_vertices"], r["road_rank"]))
    got = sorted((r.asDict() for r in ingest.validate_road_layer(spark, root).collect()), key=key)
    want = []
    for r in table(root, "roads"):
        g = r["geometry"]
        want.append({"road_id": r["road_id"], "road_name": name_of(r["road_name"]), "road_rank": RANKS.get(r["road_class"], 0), "n_parts": len(g or []),
                     "n_vertices": sum(len(p) for p in g or []), "length_m": None if g is None else length(g),
                     "valid": bool(g) and all(len(p) >= 2 for p in g) and length(g) > 0})
    want.sort(key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g.pop("length_m") == pytest.approx(w.pop("length_m"), rel=1e-3)
        assert g == w


def test_layer_bounds(spark, sf001):
    got = emission_maps.road_layer_bounds(spark, sf001).first()
    points = [v for r in table(sf001, "roads") for part in r["geometry"] or [] for v in part]
    xs, ys = [v["x"] for v in points], [v["y"] for v in points]
    assert [got[c] for c in ("lng_min", "lat_min", "lng_max", "lat_max")] == [min(xs), min(ys), max(xs), max(ys)]
    assert got["y_max"] - got["y_min"] == pytest.approx(metres({"x": 0, "y": min(ys)}, {"x": 0, "y": max(ys)}), rel=0.01)


def streets(root):
    """Per street name its roads in the order of their ids."""
    found = defaultdict(list)
    for r in sorted(table(root, "roads"), key=lambda r: r["road_id"]):
        if name_of(r["road_name"]):
            found[name_of(r["road_name"])].append(r)
    return found


def test_streets_hold_the_parts_of_their_roads(spark, sf001):
    got = {r["road_name"]: r for r in emission_maps.dissolve_roads_by_name(spark, sf001).collect()}
    want = streets(sf001)
    assert set(got) == set(want)
    for name, roads in want.items():
        assert got[name]["n_roads"] == len(roads)
        assert got[name]["road_class"] == next((r["road_class"] for r in roads if r["road_class"] is not None), None)
        assert plain(got[name]["geometry"]) == [p for r in roads for p in plain(r["geometry"])]


def test_street_map_shapes_and_written_layers(spark, sf0001):
    shapes = streets(sf0001)
    got = emission_maps.road_name_emission_map(spark, sf0001).collect()
    assert got
    for r in got:
        assert plain(r["geometry"]) == [p for road in shapes[r["road_name"]] for p in plain(road["geometry"])]
    layers = {r["layer"]: r for r in emission_maps.export_emission_layers_geojson(spark, sf0001).collect()}
    assert set(layers) == {"grid", "region", "road_name"}
    features = [json.loads(r["value"]) for r in spark.read.text(layers["road_name"]["path"]).collect()]
    assert len(features) == layers["road_name"]["features"] == len(got)
    assert {f["properties"]["road_name"] for f in features} == {r["road_name"] for r in got}


def test_road_density_of_districts(spark, sf0001):
    got = {r["region_id"]: r for r in emission_maps.region_road_density(spark, sf0001).collect()}
    assert set(got) == {r["region_id"] for r in table(sf0001, "regions")}
    km, roads = defaultdict(float), defaultdict(set)
    for r in emission_maps.road_region_shares(spark, sf0001).collect():
        km[r["region_id"]] += r["length_m"] / 1000
        roads[r["region_id"]].add(r["road_id"])
    for region, r in got.items():
        assert (r["road_km"], r["roads"]) == (pytest.approx(km[region]), len(roads[region]))
        assert r["density"] == pytest.approx(km[region] / r["area_km2"])


def test_distinct_devices_are_close_to_the_truth(spark, sf001):
    rows, devices = Counter(), defaultdict(set)
    for r in table(sf001, "camera_counts"):
        if name_of(r["camera_name"]):
            rows[name_of(r["camera_name"])] += 1
            devices[name_of(r["camera_name"])].add(r["device_code"])
    got = {r["camera_name"]: r for r in ingest.approx_distinct_devices_per_camera(spark, sf001).collect()}
    assert {n: r["rows"] for n, r in got.items()} == rows
    assert all(r["approx_devices"] == pytest.approx(len(devices[n] - {None}), rel=0.1) for n, r in got.items())


def full_rows(root):
    return [r for r in distinct(table(root, "hourly_volume")) if None not in (r["small"], r["large"])]


def test_quantiles_have_the_right_ranks(spark, sf001):
    types = {r["road_id"]: type_of(r) for r in table(sf001, "roads")}
    values = defaultdict(list)
    for r in full_rows(sf001):
        if r["road_id"] in types:
            values[types[r["road_id"]], r["hour"]].append(r["small"] + 2 * r["large"])
    got = {(r["road_type"], r["hour"]): r for r in traffic_tables.approx_hourly_pcu_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for key, r in got.items():
        n = len(values[key])
        assert r["rows"] == n
        for share, q in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert sum(v < q for v in values[key]) <= share * n + 1 and sum(v <= q for v in values[key]) >= share * n - 1


def test_sampled_profiles_are_means_of_their_roads(spark, sf001):
    names = {r["road_id"]: name_of(r["road_name"]) or "NoName" for r in table(sf001, "roads")}
    values = defaultdict(list)
    for r in full_rows(sf001):
        values[r["road_id"], r["hour"]].append((r["small"], r["large"]))
    got = traffic_tables.sampled_road_profiles(spark, sf001).collect()
    chosen = {r["road_id"] for r in got}
    assert len(chosen) == min(10, len({road for road, _ in values} & set(names)))
    assert {(r["road_id"], r["hour"]) for r in got} == {k for k in values if k[0] in chosen}
    for r in got:
        small, large = zip(*values[r["road_id"], r["hour"]])
        assert (r["small_mean"], r["large_mean"]) == (pytest.approx(sum(small) / len(small)), pytest.approx(sum(large) / len(large)))
        assert r["road_name"] == names[r["road_id"]]


def test_prediction_input_has_every_road_and_hour_with_congestion(spark, sf0001):
    days = {(r["year"], r["month"], r["day"]) for r in traffic_tables.build_training_table(spark, sf0001).collect()}
    ranks = {r["road_id"]: RANKS.get(r["road_class"], 0) for r in table(sf0001, "roads")}
    want = {}
    for r in table(sf0001, "hourly_congestion"):
        day = (r["year"], r["month"], r["day"])
        if r["cong"] is not None and day in days and r["road_id"] in ranks and date(*day).weekday() == r["weekday"]:
            key = (r["road_id"], *day, r["hour"])
            want[key] = max(want.get(key, 0), r["cong"])
    got = traffic_tables.build_prediction_input(spark, sf0001).collect()
    assert len(got) == len(want)
    assert {(r["road_id"], r["year"], r["month"], r["day"], r["hour"]): r["cong"] for r in got} == want
    assert all(r["road_rank"] == ranks[r["road_id"]] for r in got)


def records(shp):
    """Per record of a shapefile the number of its vertices."""
    at, found = 100, []
    while at < len(shp):
        words, kind = struct.unpack(">i", shp[at + 4 : at + 8])[0], struct.unpack("<i", shp[at + 8 : at + 12])[0]
        found.append(struct.unpack("<i", shp[at + 48 : at + 52])[0] if kind else 0)
        at += 8 + 2 * words
    return found


def test_road_shapefiles_give_a_row_per_record(spark, sf001):
    want = {(layer["layer_id"], i): n for layer in table(sf001, "layer_files") if layer["kind"] == "roads" for i, n in enumerate(records(layer["shp"]), 1)}
    got = deliveries.load_road_shapefiles(spark, sf001).collect()
    assert {(r["layer_id"], r["record_no"]): sum(len(p) for p in r["geometry"] or []) for r in got} == want
    assert len(got) == len(want) and all(r["road_id"] is not None for r in got)
