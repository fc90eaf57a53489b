"""Reference SQL for the traffic-table jobs, as independent checks in DuckDB.

Each constant states, over the raw tables registered as views under their own
names, what one job in :mod:`roadflow.plans.traffic_tables` or
:mod:`roadflow.plans.ingest` returns.  The tests run both and compare.
"""

# ASCII white space and the ideographic space, as trimmed from names.
_PAD = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288))"

HEAVY_VEHICLE_SHARE = """
WITH v AS (SELECT DISTINCT * FROM hourly_volume)
SELECT year, month,
       CAST(SUM(large) AS BIGINT) AS large_total,
       CAST(SUM(small) AS BIGINT) AS small_total,
       CASE WHEN SUM(large) + SUM(small) = 0 THEN NULL
            ELSE CAST(SUM(large) AS DOUBLE) / (SUM(large) + SUM(small)) END AS large_share
FROM v GROUP BY year, month
"""

HOURLY_FLOW_PROFILE = """
WITH v AS (SELECT DISTINCT * FROM hourly_volume)
SELECT hour, AVG(small) AS small_mean, AVG(large) AS large_mean, COUNT(*) AS rows
FROM v GROUP BY hour
"""

WEEKDAY_MIX_PROFILE = """
WITH v AS (SELECT DISTINCT * FROM hourly_volume WHERE small IS NOT NULL AND large IS NOT NULL),
s AS (SELECT weekday, CAST(small AS DOUBLE) / (small + 2 * large) AS small_share FROM v WHERE small + 2 * large > 0)
SELECT weekday, AVG(small_share) AS small_share_mean, AVG(1 - small_share) AS large_share_mean, COUNT(*) AS rows
FROM s GROUP BY weekday
"""

VEHICLE_MIX_LABELS = """
WITH v AS (SELECT DISTINCT * FROM hourly_volume WHERE small IS NOT NULL AND large IS NOT NULL)
SELECT road_id, year, month, day, weekday, hour, small, large, small + 2 * large AS pcu,
       CAST(small AS DOUBLE) / (small + 2 * large) AS ratio
FROM v WHERE small + 2 * large <> 0
"""

SPLIT_VEHICLE_FLOWS = """
WITH v AS (SELECT DISTINCT * FROM hourly_volume WHERE small IS NOT NULL AND large IS NOT NULL),
s AS (SELECT *, CAST(small + 2 * large AS DOUBLE) AS pcu FROM v WHERE small + 2 * large > 0)
SELECT road_id, year, month, day, weekday, hour, pcu, small / pcu AS small_share, 1 - small / pcu AS large_share,
       pcu * (small / pcu) AS small_flow, pcu * (1 - small / pcu) / 2 AS large_flow
FROM s
"""

FAULTY_ROAD_DAYS = """
WITH c AS (SELECT road_id, year, month, day, weekday, hour, MAX(cong) AS cong
           FROM (SELECT DISTINCT * FROM hourly_congestion) WHERE cong IS NOT NULL AND NOT isnan(cong)
           GROUP BY ALL),
v AS (SELECT road_id, year, month, day, weekday, hour, MIN(small) AS small, MIN(large) AS large
      FROM (SELECT DISTINCT * FROM hourly_volume) WHERE small IS NOT NULL AND large IS NOT NULL
      GROUP BY ALL HAVING COUNT(*) = 1),
j AS (SELECT c.*, v.small, v.large FROM c JOIN v USING (road_id, year, month, day, weekday, hour))
SELECT road_id, year, month, day,
       CAST(SUM(CASE WHEN small + 2 * large = 0 AND cong > 1 THEN 1 ELSE 0 END) AS BIGINT) AS bad_hours,
       COUNT(*) AS hours
FROM j GROUP BY road_id, year, month, day
HAVING SUM(CASE WHEN small + 2 * large = 0 AND cong > 1 THEN 1 ELSE 0 END) > 0
"""

CONGESTION_VOLUME_CURVE = """
WITH c AS (SELECT road_id, year, month, day, weekday, hour, MAX(cong) AS cong
           FROM (SELECT DISTINCT * FROM hourly_congestion) WHERE cong IS NOT NULL AND NOT isnan(cong)
           GROUP BY ALL),
v AS (SELECT road_id, year, month, day, weekday, hour, MIN(small + 2 * large) AS pcu
      FROM (SELECT DISTINCT * FROM hourly_volume) WHERE small IS NOT NULL AND large IS NOT NULL
      GROUP BY ALL HAVING COUNT(*) = 1),
j AS (SELECT * FROM c JOIN v USING (road_id, year, month, day, weekday, hour)),
t AS (SELECT road_id, CASE road_class WHEN 'rd00' THEN '高速公路' WHEN 'rd01' THEN '国道' WHEN 'rd02' THEN '都市高速环线'
                                      WHEN 'rd03' THEN '省道' WHEN 'rd04' THEN '县道' WHEN 'rd05' THEN '乡镇道路' ELSE '0' END
             AS road_type FROM roads)
SELECT road_type, floor(cong * 2) / 2 AS cong_band, AVG(pcu) AS mean_pcu, COUNT(*) AS rows, COUNT(DISTINCT road_id) AS roads
FROM j ANTI JOIN (SELECT * FROM j WHERE pcu = 0 AND cong > 1) USING (road_id, year, month, day)
JOIN t USING (road_id) GROUP BY ALL
"""

CONGESTION_DATA_GAPS = """
SELECT road_id, year, month, day,
       CAST(COUNT(DISTINCT CASE WHEN cong IS NOT NULL AND NOT isnan(cong) AND hour BETWEEN 0 AND 23 THEN hour END) AS INTEGER)
         AS hours_present,
       CAST(24 - COUNT(DISTINCT CASE WHEN cong IS NOT NULL AND NOT isnan(cong) AND hour BETWEEN 0 AND 23 THEN hour END)
         AS INTEGER) AS missing_hours
FROM hourly_congestion GROUP BY road_id, year, month, day
HAVING COUNT(DISTINCT CASE WHEN cong IS NOT NULL AND NOT isnan(cong) AND hour BETWEEN 0 AND 23 THEN hour END) < 24
"""

PERIOD_LABELS = """
SELECT DISTINCT road_id, year, month, day, weekday, hour,
       CASE WHEN weekday BETWEEN 0 AND 4 THEN '工作日' WHEN weekday BETWEEN 5 AND 6 THEN '双休日' END AS day_type,
       CASE WHEN hour IN (7, 8, 9) THEN '早高峰' WHEN hour IN (17, 18, 19) THEN '晚高峰' END AS peak
FROM road_emissions
"""

DECODE_ROAD_LABELS = """
WITH r AS (SELECT road_id, CASE road_class WHEN 'rd00' THEN 6 WHEN 'rd01' THEN 5 WHEN 'rd02' THEN 4
                                           WHEN 'rd03' THEN 3 WHEN 'rd04' THEN 2 WHEN 'rd05' THEN 1 ELSE 0 END AS road_rank
           FROM roads)
SELECT road_id, CAST(road_rank AS INTEGER) AS road_rank,
       CASE road_rank WHEN 6 THEN '高速公路' WHEN 5 THEN '国道' WHEN 4 THEN '都市高速环线' WHEN 3 THEN '省道'
                      WHEN 2 THEN '县道' WHEN 1 THEN '乡镇道路' ELSE CAST(road_rank AS VARCHAR) END AS road_type
FROM r
"""

ENCODE_ROAD_FEATURES = """
SELECT road_id,
       CAST(CASE road_class WHEN 'rd00' THEN 6 WHEN 'rd01' THEN 5 WHEN 'rd02' THEN 4
                            WHEN 'rd03' THEN 3 WHEN 'rd04' THEN 2 WHEN 'rd05' THEN 1 ELSE 0 END AS INTEGER) AS road_rank,
       COALESCE(CAST(speed_limit AS DOUBLE), 0) AS speed_limit, COALESCE(CAST(width_m AS DOUBLE), 0) AS width_m,
       COALESCE(CAST(poi_density AS DOUBLE), 0) AS poi_density, COALESCE(CAST(bus_stops AS DOUBLE), 0) AS bus_stops,
       COALESCE(CAST(signal_count AS DOUBLE), 0) AS signal_count, COALESCE(CAST(is_oneway AS DOUBLE), 0) AS is_oneway
FROM roads
"""

CAMERA_WORKBOOK_QUALITY = f"""
WITH r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY workbook, sheet, row_no) AS copies,
         ROW_NUMBER() OVER (PARTITION BY workbook, sheet, row_no) AS k
  FROM camera_counts)
SELECT workbook,
       COUNT(*) AS rows,
       CAST(SUM(CASE WHEN k = 1 THEN 1 ELSE 0 END) AS BIGINT) AS distinct_rows,
       CAST(SUM(CASE WHEN camera_name IS NULL OR trim(camera_name, {_PAD}) = '' THEN 1 ELSE 0 END) AS BIGINT) AS null_name,
       CAST(SUM(CASE WHEN small_plates IS NULL OR large_plates IS NULL OR other_plates IS NULL
                       OR small_plates < 0 OR large_plates < 0 OR other_plates < 0 THEN 1 ELSE 0 END) AS BIGINT) AS bad_counts,
       CAST(SUM(CASE WHEN total_flow IS NOT NULL AND small_plates IS NOT NULL AND large_plates IS NOT NULL
                       AND other_plates IS NOT NULL AND total_flow <> small_plates + large_plates + other_plates
                     THEN 1 ELSE 0 END) AS BIGINT) AS total_mismatch,
       CAST(SUM(CASE WHEN loaded_at > analysis_time + INTERVAL 7 DAY THEN 1 ELSE 0 END) AS BIGINT) AS late,
       MIN(analysis_time) AS first_interval, MAX(analysis_time) AS last_interval, MAX(loaded_at) AS loaded_at
FROM r GROUP BY workbook
"""

CALENDAR_KEYS = """
WITH d AS (SELECT DISTINCT year, month, day,
                  CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) AS date
           FROM hourly_congestion)
SELECT year, month, day, date,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN month BETWEEN 3 AND 5 THEN 0 WHEN month BETWEEN 6 AND 8 THEN 1
                 WHEN month BETWEEN 9 AND 11 THEN 2 ELSE 3 END AS INTEGER) AS season,
       CAST(week(date) - week(date_trunc('month', date)) AS INTEGER) AS week,
       CAST((day - 1 + isodow(date_trunc('month', date)) - 1) // 7 AS INTEGER) AS week_calendar
FROM d WHERE date IS NOT NULL
"""

_VALID_DATE = "CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE)"

CAMERA_HOURLY_FLOW = f"""
WITH c AS (SELECT DISTINCT workbook, sheet, row_no, device_code, trim(camera_name, {_PAD}) AS camera_name,
                  camera_direction, analysis_time, small_plates, large_plates, other_plates, total_flow, loaded_at
           FROM camera_counts WHERE camera_name IS NOT NULL AND trim(camera_name, {_PAD}) <> ''),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY device_code, analysis_time
                                                  ORDER BY loaded_at DESC, workbook DESC, sheet DESC, row_no DESC) AS rn
                     FROM c) WHERE rn = 1)
SELECT camera_name, camera_direction, CAST(analysis_time AS DATE) AS date, CAST(hour(analysis_time) AS INTEGER) AS hour,
       CAST(SUM(small_plates) AS BIGINT) AS small, CAST(SUM(large_plates) AS BIGINT) AS large,
       CAST(SUM(COALESCE(other_plates, 0)) AS BIGINT) AS other,
       CAST(SUM(small_plates) + 2 * SUM(large_plates) AS BIGINT) AS pcu,
       COUNT(DISTINCT device_code) AS devices, COUNT(*) AS intervals
FROM l WHERE small_plates >= 0 AND large_plates >= 0
GROUP BY camera_name, camera_direction, CAST(analysis_time AS DATE), hour(analysis_time)
"""

_VALID_KEY = f"""month BETWEEN 1 AND 12 AND {_VALID_DATE} IS NOT NULL AND hour BETWEEN 0 AND 23
  AND isodow({_VALID_DATE}) - 1 = weekday AND road_id IN (SELECT road_id FROM roads)"""

INGEST_HOURLY_VOLUME = f"""
SELECT road_id, year, month, day, weekday, hour, small, large, small + 2 * large AS pcu
FROM (SELECT DISTINCT * FROM hourly_volume) WHERE {_VALID_KEY}
"""

INGEST_HOURLY_CONGESTION = f"""
SELECT road_id, year, month, day, weekday, hour, MAX(cong) AS cong
FROM (SELECT DISTINCT * FROM hourly_congestion)
WHERE {_VALID_KEY} AND cong IS NOT NULL AND NOT isnan(cong) AND cong >= 1
GROUP BY road_id, year, month, day, weekday, hour
"""

INGEST_ROAD_EMISSIONS = f"""
WITH e AS (SELECT road_id, year, month, day, weekday, hour,
                  NULLIF(trim(road_name, {_PAD}), '') AS road_name,
                  CASE WHEN isnan(nox_small) THEN NULL ELSE nox_small END AS nox_small,
                  CASE WHEN isnan(nox_large) THEN NULL ELSE nox_large END AS nox_large,
                  CASE WHEN isnan(nox_total) THEN NULL ELSE nox_total END AS nox_total
           FROM (SELECT DISTINCT * FROM road_emissions))
SELECT * FROM e WHERE {_VALID_KEY}
"""

ROAD_CLASS_MIX_PROFILE = """
WITH v AS (SELECT DISTINCT * FROM hourly_volume WHERE small IS NOT NULL AND large IS NOT NULL),
s AS (SELECT road_id, CAST(small AS DOUBLE) / (small + 2 * large) AS small_share FROM v WHERE small + 2 * large > 0),
t AS (SELECT road_id, CASE road_class WHEN 'rd00' THEN '高速公路' WHEN 'rd01' THEN '国道' WHEN 'rd02' THEN '都市高速环线'
                                      WHEN 'rd03' THEN '省道' WHEN 'rd04' THEN '县道' WHEN 'rd05' THEN '乡镇道路' ELSE '0' END
             AS road_type FROM roads)
SELECT road_type, AVG(small_share) AS small_share_mean, AVG(1 - small_share) AS large_share_mean, COUNT(*) AS rows
FROM s JOIN t USING (road_id) GROUP BY road_type
"""

TRUTH_PREDICTION_FIT = """
WITH v AS (SELECT DISTINCT * FROM hourly_volume WHERE small IS NOT NULL AND large IS NOT NULL),
y AS (SELECT road_id, hour, CAST(small + 2 * large AS DOUBLE) AS y FROM v),
p AS (SELECT road_id, hour, AVG(y) AS p FROM y GROUP BY road_id, hour)
SELECT COUNT(*) AS rows, regr_slope(p, y) AS slope, regr_intercept(p, y) AS intercept
FROM y JOIN p USING (road_id, hour)
"""


def _gcj_offset(lng: str, lat: str) -> tuple[str, str]:
    x, y = f"({lng} - 105.0)", f"({lat} - 35.0)"
    c = f"(20.0 * sin(pi() * 6.0 * {x}) + 20.0 * sin(pi() * 2.0 * {x}))"
    north = (f"(-100.0 + 2.0 * {x} + 3.0 * {y} + 0.2 * {y} * {y} + 0.1 * {x} * {y} + 0.2 * sqrt(abs({x})) "
             f"+ 2.0 / 3.0 * ({c} + 20.0 * sin(pi() * {y}) + 40.0 * sin(pi() * {y} / 3.0) "
             f"+ 160.0 * sin(pi() * {y} / 12.0) + 320.0 * sin(pi() * {y} / 30.0)))")
    east = (f"(300.0 + {x} + 2.0 * {y} + 0.1 * {x} * {x} + 0.1 * {x} * {y} + 0.1 * sqrt(abs({x})) "
            f"+ 2.0 / 3.0 * ({c} + 20.0 * sin(pi() * {x}) + 40.0 * sin(pi() * {x} / 3.0) "
            f"+ 150.0 * sin(pi() * {x} / 12.0) + 300.0 * sin(pi() * {x} / 30.0)))")
    w = f"(1.0 - 0.00669342162296594323 * pow(sin(radians({lat})), 2))"
    dlat = f"degrees({north} * pow({w}, 1.5) / (6378245.0 * (1.0 - 0.00669342162296594323)))"
    dlng = f"degrees({east} * sqrt({w}) / (6378245.0 * cos(radians({lat}))))"
    return dlng, dlat


_OUTSIDE = "(lng NOT BETWEEN 72.004 AND 137.8347 OR lat NOT BETWEEN 0.8293 AND 55.8271)"
_DLNG, _DLAT = _gcj_offset("lng", "lat")

DATUM_WGS_TO_GCJ = f"""
SELECT camera_id,
       CASE WHEN {_OUTSIDE} THEN lng ELSE lng + {_DLNG} END AS lng,
       CASE WHEN {_OUTSIDE} THEN lat ELSE lat + {_DLAT} END AS lat
FROM camera_sites
"""

DATUM_GCJ_TO_WGS = f"""
SELECT camera_id,
       CASE WHEN {_OUTSIDE} THEN lng ELSE lng - {_DLNG} END AS lng,
       CASE WHEN {_OUTSIDE} THEN lat ELSE lat - {_DLAT} END AS lat
FROM camera_sites
"""

# Street-name rollups, written in the row-by-row order (units first, then names).
_NAMED_FACTS = f"""
WITH f AS (SELECT DISTINCT * FROM road_emissions),
r AS (SELECT road_id, NULLIF(trim(road_name, {_PAD}), '') AS layer_name FROM roads),
n AS (SELECT f.*, COALESCE(NULLIF(trim(f.road_name, {_PAD}), ''), r.layer_name) AS name
      FROM f LEFT JOIN r USING (road_id))
"""

ROAD_NAME_DAY_AVERAGE = _NAMED_FACTS + """,
d AS (SELECT name, road_id, year, month, day,
             CASE WHEN weekday BETWEEN 0 AND 4 THEN '工作日' WHEN weekday BETWEEN 5 AND 6 THEN '双休日' END AS day_type,
             SUM(COALESCE(nox_small, 0)) AS s, SUM(COALESCE(nox_large, 0)) AS l, SUM(COALESCE(nox_total, 0)) AS t
      FROM n WHERE name IS NOT NULL GROUP BY ALL),
u AS (SELECT name, road_id, day_type, AVG(s) AS s, AVG(l) AS l, AVG(t) AS t
      FROM d WHERE day_type IS NOT NULL GROUP BY ALL)
SELECT name AS road_name, day_type, SUM(s) * 365 / 1000 AS nox_small_kg, SUM(l) * 365 / 1000 AS nox_large_kg,
       SUM(t) * 365 / 1000 AS nox_total_kg
FROM u GROUP BY name, day_type
"""

ROAD_NAME_HOURLY_PROFILE = _NAMED_FACTS + """,
u AS (SELECT name, road_id, hour, AVG(nox_small) AS s, AVG(nox_large) AS l, AVG(nox_total) AS t
      FROM n WHERE name IS NOT NULL AND weekday BETWEEN 0 AND 4 GROUP BY ALL)
SELECT name AS road_name, hour, SUM(s) AS nox_small_g, SUM(l) AS nox_large_g, SUM(t) AS nox_total_g
FROM u GROUP BY name, hour
"""

# Grid rollups in the row-by-row order: every hourly row is first scaled by the
# road's share of each cell (a view named weights), then aggregated.
_ALLOCATED = """
WITH f AS (SELECT DISTINCT * FROM road_emissions),
a AS (SELECT f.road_id, w.grid_id, f.year, f.month, f.day, f.weekday, f.hour,
             f.nox_small * w.ratio AS s, f.nox_large * w.ratio AS l, f.nox_total * w.ratio AS t
      FROM f JOIN weights w USING (road_id))
"""

GRID_YEAR_TOTAL_ALLOCATED = _ALLOCATED + """,
d AS (SELECT road_id, grid_id, year, month, day, SUM(COALESCE(s, 0)) AS s, SUM(COALESCE(l, 0)) AS l,
             SUM(COALESCE(t, 0)) AS t FROM a GROUP BY ALL),
u AS (SELECT road_id, grid_id, AVG(s) AS s, AVG(l) AS l, AVG(t) AS t FROM d GROUP BY ALL)
SELECT grid_id, SUM(s) * 365 / 1e6 AS nox_small_t, SUM(l) * 365 / 1e6 AS nox_large_t, SUM(t) * 365 / 1e6 AS nox_total_t
FROM u GROUP BY grid_id
"""

GRID_PEAK_HOUR_ALLOCATED = _ALLOCATED + """,
p AS (SELECT *, CASE WHEN weekday BETWEEN 0 AND 4 THEN '工作日' WHEN weekday BETWEEN 5 AND 6 THEN '双休日' END AS day_type,
             CASE WHEN hour IN (7, 8, 9) THEN '早高峰' WHEN hour IN (17, 18, 19) THEN '晚高峰' END AS peak FROM a),
h AS (SELECT road_id, grid_id, day_type, peak, hour, AVG(s) AS s, AVG(l) AS l, AVG(t) AS t
      FROM p WHERE day_type IS NOT NULL AND peak IS NOT NULL GROUP BY ALL),
u AS (SELECT road_id, grid_id, day_type, peak, AVG(s) AS s, AVG(l) AS l, AVG(t) AS t FROM h GROUP BY ALL)
SELECT grid_id, day_type, peak, SUM(s) AS nox_small_g, SUM(l) AS nox_large_g, SUM(t) AS nox_total_g
FROM u GROUP BY grid_id, day_type, peak
"""
