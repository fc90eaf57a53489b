"""Hourly NOx of every road from modelled vehicle flows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import layers, modeling, traffic
from roadflow.operators.rollups import distinct_facts
from roadflow.plans.models import MIX_FOREST, final_vehicle_flows, written_training
from roadflow.session import run_dir, written
from roadflow.sources.tables import SCHEMAS, read_table

KINDS = ("small", "large")


def emission_factors(counts: DataFrame, emissions: DataFrame, roads: DataFrame) -> DataFrame:
    """Grams of NOx per vehicle-kilometre of small and large vehicles, per road type: road_type, small_factor, large_factor.

    `counts` has vehicles and `emissions` grams per road and hour; `roads` has
    road_id, road_type and km.  A type without measured traffic gets the factor
    of all types together, or NULL if there is none.
    """
    known = [F.col(f"nox_{k}").isNotNull() & ~F.isnan(f"nox_{k}") for k in KINDS]
    rows = counts.join(distinct_facts(emissions).where(known[0] & known[1]), traffic.HOUR_KEY).join(roads.where("km > 0"), "road_id")
    sums = [F.sum(x).alias(n) for k in KINDS for n, x in ((f"{k}_grams", F.col(f"nox_{k}")), (f"{k}_km", F.col(k) * F.col("km")))]
    measured = written(rows.groupBy("road_type").agg(*sums), "measured_emissions")
    whole = measured.agg(*[F.sum(c).alias(c) for k in KINDS for c in (f"{k}_grams", f"{k}_km")]).first()
    factors = []
    for k in KINDS:
        overall = whole[f"{k}_grams"] / whole[f"{k}_km"] if whole[f"{k}_km"] else None
        factors.append(F.coalesce(F.try_divide(f"{k}_grams", f"{k}_km"), F.lit(overall).cast("double")).alias(f"{k}_factor"))
    types = roads.select("road_type").distinct()
    return types.join(measured.withColumnRenamed("road_type", "measured_type"), F.col("road_type").eqNullSafe(F.col("measured_type")), "left") \
        .select("road_type", *factors)


def city_emissions_from_flows(spark: SparkSession, root: str, params: modeling.ForestParams = modeling.ForestParams(),
                              mix_params: modeling.ForestParams = MIX_FOREST) -> DataFrame:
    """Hourly NOx per road from the estimated flows of the whole city, roads without cameras included.

    Emission factors come from hours with both counted vehicles and measured
    emissions.  The result is also written as a table `road_emissions.parquet`
    as the emission maps read it.
    """
    roads = read_table(spark, root, "roads")
    km = layers.road_lengths(roads).join(traffic.road_types(roads), "road_id").select("road_id", "road_type", (F.col("length_m") / 1000).alias("km"))
    counts = written_training(spark, root)  # once, for the factors and the forests
    with ThreadPoolExecutor(1) as pool:
        # Worked out while the forests are fitted, which leaves cores idle.
        measured = pool.submit(emission_factors, counts, read_table(spark, root, "road_emissions"), km)
        flows = final_vehicle_flows(spark, root, params, mix_params)
        factors = measured.result()
    rows = flows.join(km.select("road_id", "km"), "road_id") \
        .join(factors.withColumnRenamed("road_type", "factor_type"), F.col("road_type").eqNullSafe(F.col("factor_type")))
    small, large = (F.col(f"{k}_flow") * F.col("km") * F.col(f"{k}_factor") for k in KINDS)
    out = rows.select(*traffic.HOUR_KEY, "road_type", "km", "small_flow", "large_flow", "small_factor", "large_factor",
                      small.alias("nox_small"), large.alias("nox_large"), (small + large).alias("nox_total"), "road_name")
    out = written(out, "city_emissions")
    named = out.withColumn("road_name", F.nullif(F.col("road_name"), F.lit("NoName")))
    named.select(*SCHEMAS["road_emissions"].names).write.parquet(f"{run_dir(spark, 'city_emission_table')}/road_emissions.parquet")
    return out.drop("road_name")
