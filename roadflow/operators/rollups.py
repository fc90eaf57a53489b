"""Emission rollups: yearly totals, daily and peak-hour averages, hourly profiles.

A *unit* is the finest key (a road, or a road and a street name) and a *group*
the output key (a grid cell, a district, a street name).  Means are taken over
the observed rows of each unit, so the levels are computed in order:

* daily sums per unit and date, then the unit's mean over its dates;
* or hourly means per unit, then means over hours;
* then the sum over the units of each group.

When a layer weights a road by the share of its length in each cell or
district, the weight is constant per (road, layer unit), so it is applied to
the per-road result instead of to every hourly row.  The hourly facts are thus
shuffled once (partitioned by road and date, which also serves the duplicate
removal) and only one small row per road meets the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.calendar import WORKDAY, day_type, peak
from roadflow.operators.frames import dealt

MEASURES = ("nox_small", "nox_large", "nox_total")
DATE_KEY = ["year", "month", "day"]


def distinct_facts(emissions: DataFrame) -> DataFrame:
    """Rows equal in every column count once.

    The shuffle for the duplicate removal is keyed by road and date, the key of
    the daily sums that follow, so both share one exchange.  A road-day holds
    at most a day of hourly rows, which bounds every partition key.
    """
    return dealt(emissions, "road_id", *DATE_KEY).dropDuplicates()


def _zero_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


@dataclass
class EmissionRollup:
    """Rollups of hourly emission facts to a layer.

    facts: deduplicated hourly rows with road_id, the date keys, weekday, hour,
    the three measures and every column of ``unit_cols``.
    weights: optional (road_id, group_col, ratio) shares of each road.
    """

    facts: DataFrame
    group_col: str
    unit_cols: tuple[str, ...] = ("road_id",)
    weights: DataFrame | None = None
    measures: tuple[str, ...] = MEASURES

    def _allocate(self, per_unit: DataFrame, keys: list[str]) -> DataFrame:
        """Scale per-road values by their layer shares and sum per group."""
        if self.weights is not None:
            w = self.weights.select("road_id", self.group_col, "ratio")
            per_unit = per_unit.join(w, "road_id")
            vals = [(F.col(m) * F.col("ratio")).alias(m) for m in self.measures]
            per_unit = per_unit.select(self.group_col, *keys, *vals)
        return per_unit.groupBy(self.group_col, *keys).agg(*[F.sum(m).alias(m) for m in self.measures])

    def _daily_means(self, f: DataFrame, extra: list[str]) -> DataFrame:
        daily = f.groupBy(*self.unit_cols, *extra, *DATE_KEY).agg(
            *[F.sum(_zero_null(m)).alias(m) for m in self.measures])
        return daily.groupBy(*self.unit_cols, *extra).agg(*[F.avg(m).alias(m) for m in self.measures])

    def year_total(self, factor: float = 365.0 / 1e6, suffix: str = "_t") -> DataFrame:
        """Mean daily sum per unit, summed per group, times 365 / 10^6 (tonnes)."""
        out = self._allocate(self._daily_means(self.facts, []), [])
        return out.select(self.group_col, *[(F.col(m) * F.lit(factor)).alias(m + suffix) for m in self.measures])

    def day_average(self, day_factor: float = 365.0, suffix: str = "_kg") -> DataFrame:
        """Per day type: mean daily sum per unit, summed per group, times day_factor / 1000."""
        f = self.facts.withColumn("day_type", day_type(F.col("weekday"))).where(F.col("day_type").isNotNull())
        out = self._allocate(self._daily_means(f, ["day_type"]), ["day_type"])
        return out.select(self.group_col, "day_type",
                          *[(F.col(m) * F.lit(day_factor / 1000.0)).alias(m + suffix) for m in self.measures])

    def peak_hour_average(self, suffix: str = "_g") -> DataFrame:
        """Per day type and peak: mean per unit and hour, mean over hours, sum per group."""
        f = self.facts.withColumn("day_type", day_type(F.col("weekday"))).withColumn("peak", peak(F.col("hour")))
        f = f.where(F.col("day_type").isNotNull() & F.col("peak").isNotNull())
        keys = ["day_type", "peak"]
        hourly = f.groupBy(*self.unit_cols, *keys, "hour").agg(*[F.avg(m).alias(m) for m in self.measures])
        per_unit = hourly.groupBy(*self.unit_cols, *keys).agg(*[F.avg(m).alias(m) for m in self.measures])
        out = self._allocate(per_unit, keys)
        return out.select(self.group_col, *keys, *[F.col(m).alias(m + suffix) for m in self.measures])

    def hourly_profile(self, which_day_type: str = WORKDAY, suffix: str = "_g") -> DataFrame:
        """For one day type: mean per unit and hour, summed per group and hour."""
        f = self.facts.where(day_type(F.col("weekday")) == F.lit(which_day_type))
        per_unit = f.groupBy(*self.unit_cols, "hour").agg(*[F.avg(m).alias(m) for m in self.measures])
        out = self._allocate(per_unit, ["hour"])
        return out.select(self.group_col, "hour", *[F.col(m).alias(m + suffix) for m in self.measures])


#: Rollups of the periodic maps and their key columns besides the unit.
PERIODIC_KEYS = ["rollup", "day_type", "peak", "hour"]


def periodic_means(facts: DataFrame, units: list[list[str]]) -> DataFrame:
    """Daily, peak-hour and hourly means per unit and day type, for several kinds of units from one pass over the facts.

    Each kind of unit is a list of columns.  Result: these columns (null for
    units of another kind), `kind` (the place of the kind in `units`), rollup
    ('day', 'peak_hour' or 'hour'), day_type, peak, hour and the measures.  Days
    are sums over their hours, hours are means over their days, and a peak is the
    mean of its hours.
    """
    columns = list(dict.fromkeys(c for unit in units for c in unit))
    f = facts.withColumn("day_type", day_type(F.col("weekday"))).where(F.col("day_type").isNotNull())
    sets = [[*unit, "day_type", *level] for unit in units for level in (DATE_KEY, ["hour"])]
    keys = [*columns, "day_type", *DATE_KEY, "hour"]
    # grouping_id has a bit for every key that a set leaves out, the first key's highest.
    number = [sum(1 << i for i, k in enumerate(reversed(keys)) if k not in s) for s in sets]
    levels = f.groupingSets([[F.col(k) for k in s] for s in sets], *[F.col(k) for k in keys]).agg(
        F.grouping_id().cast("int").alias("grouped"),
        *[F.sum(_zero_null(m)).alias(f"{m}_sum") for m in MEASURES], *[F.avg(m).alias(f"{m}_mean") for m in MEASURES])
    kind = F.create_map(*[F.lit(x) for i, n in enumerate(number) for x in (n, i // 2)])
    of_day = F.col("grouped").isin(number[::2])
    rows = levels.select(*columns, kind[F.col("grouped")].alias("kind"), "day_type", "hour", of_day.alias("of_day"), peak(F.col("hour")).alias("peak"),
                         *[F.when(of_day, F.col(f"{m}_sum")).otherwise(F.col(f"{m}_mean")).alias(m) for m in MEASURES])
    # An hour counts for itself and for its peak.
    none = F.lit(None)
    entry = lambda rollup, peak_name, hour: F.struct(F.lit(rollup).alias("rollup"), peak_name.cast("string").alias("peak"), hour.cast("int").alias("hour"))
    entries = F.when(F.col("of_day"), F.array(entry("day", none, none))) \
        .when(F.col("peak").isNull(), F.array(entry("hour", none, F.col("hour")))) \
        .otherwise(F.array(entry("hour", none, F.col("hour")), entry("peak_hour", F.col("peak"), none)))
    rows = rows.select(*columns, "kind", "day_type", *MEASURES, F.explode(entries).alias("e"))
    return rows.groupBy(*columns, "kind", "e.rollup", "day_type", "e.peak", "e.hour").agg(*[F.avg(m).alias(m) for m in MEASURES])


def with_small_share(profile: DataFrame, small: str = "nox_small_g", large: str = "nox_large_g") -> DataFrame:
    """small / (small + large); the total column is not the divisor; NULL on a zero divisor."""
    return profile.withColumn("small_share", F.try_divide(F.col(small), F.col(small) + F.col(large)))


def per_area(df: DataFrame, areas: DataFrame, id_col: str, value_cols: list[str]) -> DataFrame:
    """Divide values by the layer unit's area in km²; column names stay."""
    j = df.join(areas.select(id_col, "area_km2"), id_col)
    return j.select(*[c for c in df.columns if c not in value_cols],
                    *[F.try_divide(F.col(c), F.col("area_km2")).alias(c) for c in value_cols]) \
        .select(*df.columns)


def top_cells(year_total: DataFrame, id_col: str = "grid_id", value_col: str = "nox_total_t", k: int = 10) -> DataFrame:
    """The k largest groups by value (ties to the lower id) and their share of the whole."""
    total = year_total.agg(F.sum(value_col).alias("_total"))
    top = year_total.orderBy(F.col(value_col).desc(), F.col(id_col)).limit(k)
    w = Window.orderBy(F.col(value_col).desc(), F.col(id_col))
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.crossJoin(total).select(
        "rank", id_col, value_col, F.try_divide(F.col(value_col), F.col("_total")).alias("share"))
