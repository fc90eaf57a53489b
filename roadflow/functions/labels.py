"""Coded categories of the road layer and camera sites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Road class codes and their numeric rank (rd00 expressway .. rd05 township road).
ROAD_CLASS_RANK = {"rd00": 6, "rd01": 5, "rd02": 4, "rd03": 3, "rd04": 2, "rd05": 1}

# Display names of the road ranks as the result tables show them.
ROAD_TYPE_LABEL = {6: "高速公路", 5: "国道", 4: "都市高速环线", 3: "省道", 2: "县道", 1: "乡镇道路"}

# Camera direction spellings that mean north-south, and their English codes.
NORTH_SOUTH = ("南北", "NS")
DIRECTION_CODE = {"南北": "NS", "东西": "EW"}


def _literal_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def road_rank(road_class: Column) -> Column:
    """Exact codes rd00..rd05 give 6..1; anything else, NULL included, gives 0."""
    return F.coalesce(F.try_element_at(_literal_map(ROAD_CLASS_RANK), road_class), F.lit(0)).cast("int")


def road_type(rank: Column) -> Column:
    """Display label of a rank; an unknown rank passes through as its text."""
    return F.coalesce(F.try_element_at(_literal_map(ROAD_TYPE_LABEL), rank.cast("int")), rank.cast("string"))


def direction_code(direction: Column) -> Column:
    """南北 / 东西 become NS / EW; other values pass through."""
    return F.coalesce(F.try_element_at(_literal_map(DIRECTION_CODE), direction), direction)


def is_north_south(direction: Column) -> Column:
    return F.coalesce(direction.isin(*NORTH_SOUTH), F.lit(False))
