"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

import math

import duckdb
import pytest

from roadflow.plans import cameras, ingest, reference_sql, traffic_tables

TABLES = ["roads", "hourly_volume", "hourly_congestion", "road_emissions", "camera_counts", "camera_sites"]

CASES = {
    "HEAVY_VEHICLE_SHARE": traffic_tables.heavy_vehicle_share,
    "HOURLY_FLOW_PROFILE": traffic_tables.hourly_flow_profile,
    "WEEKDAY_MIX_PROFILE": traffic_tables.weekday_mix_profile,
    "VEHICLE_MIX_LABELS": traffic_tables.vehicle_mix_labels,
    "SPLIT_VEHICLE_FLOWS": traffic_tables.split_vehicle_flows,
    "FAULTY_ROAD_DAYS": traffic_tables.faulty_road_days,
    "CONGESTION_DATA_GAPS": traffic_tables.congestion_data_gaps,
    "CONGESTION_VOLUME_CURVE": traffic_tables.congestion_volume_curve,
    "PERIOD_LABELS": traffic_tables.period_labels,
    "DECODE_ROAD_LABELS": traffic_tables.decode_road_labels,
    "ENCODE_ROAD_FEATURES": traffic_tables.encode_road_features,
    "CAMERA_WORKBOOK_QUALITY": ingest.camera_workbook_quality,
    "CALENDAR_KEYS": traffic_tables.calendar_keys,
    "CAMERA_HOURLY_FLOW": ingest.camera_hourly_flow,
    "INGEST_HOURLY_VOLUME": ingest.ingest_hourly_volume,
    "INGEST_HOURLY_CONGESTION": ingest.ingest_hourly_congestion,
    "INGEST_ROAD_EMISSIONS": ingest.ingest_road_emissions,
    "ROAD_CLASS_MIX_PROFILE": traffic_tables.road_class_mix_profile,
    "TRUTH_PREDICTION_FIT": traffic_tables.truth_prediction_fit,
    "DATUM_WGS_TO_GCJ": cameras.datum_wgs_to_gcj,
    "DATUM_GCJ_TO_WGS": cameras.datum_gcj_to_wgs,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(getattr(reference_sql, name)).fetchall()
    df = CASES[name](spark, root)
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("name,job", [("ROAD_NAME_DAY_AVERAGE", "road_name_day_average"),
                                      ("ROAD_NAME_HOURLY_PROFILE", "road_name_hourly_profile")])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_street_name_rollups_match_sql(spark, data_dir, name, job, scale):
    from roadflow.plans import emission_maps
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = {tuple(r[:2]): r[2:] for r in con.execute(getattr(reference_sql, name)).fetchall()}
    got = {tuple(r[:2]): tuple(r[2:]) for r in getattr(emission_maps, job)(spark, root).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9), k


@pytest.mark.parametrize("name,job,keys", [("GRID_YEAR_TOTAL_ALLOCATED", "year_total", 1),
                                           ("GRID_PEAK_HOUR_ALLOCATED", "peak_hour_average", 3)])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grid_rollups_match_row_by_row_allocation(spark, data_dir, name, job, keys, scale):
    from roadflow.plans import emission_maps
    root = f"{data_dir}/{scale}"
    roll = emission_maps.grid_rollup(spark, root)
    weights = roll.weights.toPandas()
    con = duckdb.connect()
    con.register("weights", weights)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = {tuple(r[:keys]): r[keys:] for r in con.execute(getattr(reference_sql, name)).fetchall()}
    got = {tuple(r[:keys]): tuple(r[keys:]) for r in getattr(roll, job)().collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_region_density_matches_row_by_row_allocation(spark, data_dir, scale):
    from roadflow.operators import layers
    from roadflow.plans import emission_maps
    from roadflow.sources.tables import read_table
    root = f"{data_dir}/{scale}"
    roll = emission_maps.region_rollup(spark, root)
    con = duckdb.connect()
    con.register("weights", roll.weights.withColumnRenamed("region_id", "grid_id").toPandas())
    areas = {r.region_id: r.area_km2 for r in layers.region_areas(read_table(spark, root, "regions")).collect()}
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = {r[0]: tuple(v / areas[r[0]] for v in r[1:]) for r in con.execute(reference_sql.GRID_YEAR_TOTAL_ALLOCATED).fetchall()}
    got = {r.region_id: (r.nox_small_t, r.nox_large_t, r.nox_total_t)
           for r in emission_maps.region_emission_year_density(spark, root).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k
