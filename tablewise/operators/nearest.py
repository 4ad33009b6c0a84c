"""Nearest neighbours on the globe, searched in cells that grow until the answer is certain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.workspace import stored

RADIUS_KM = 6371.0
FIRST_CELL_KM, GROWTH = 0.02, 4


def on_sphere(latitude: str, longitude: str) -> list[Column]:
    """Coordinates x, y and z in km from the centre of the earth."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [
        (RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (RADIUS_KM * F.sin(lat)).alias("z"),
    ]


def nearest(points: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest other points of the same group, as the crow flies.

    Takes (name, kind, latitude, longitude) without nulls and returns (name, rank, neighbour,
    distance_km); equal distances are ordered by neighbour.

    Points at one position are searched once and represented by their first names. Space
    is cut into cubes. A position looks at its own cube and those around it, and is done when
    enough names lie within one cube's width. The others go on with cubes ``GROWTH`` times as
    wide. Few positions near each other can be left over, since they would be done
    otherwise, so the pairs compared stay in proportion to the points, crowded or not.
    """
    points = stored(points.select("name", "kind", *on_sphere("latitude", "longitude")), "points")
    place = ["kind", "x", "y", "z"]
    first = Window.partitionBy(*place).orderBy("name")
    named = points.withColumn("order", F.row_number().over(first)).where(F.col("order") <= count + 1)
    places = stored(named.groupBy(*place).agg(F.array_sort(F.collect_list("name")).alias("names")), "positions")

    def cell(c: str, width: float) -> Column:
        return F.floor(F.col(c) / width)

    open_, width, done = places.select(*place), FIRST_CELL_KM, []
    while True:
        around = open_
        for c in ("x", "y", "z"):
            around = around.withColumn(f"cell_{c}", F.explode(F.array(*(cell(c, width) + step for step in (-1, 0, 1)))))
        others = places.select(
            "kind", *(F.col(c).alias(f"{c}2") for c in ("x", "y", "z")), *(cell(c, width).alias(f"cell_{c}") for c in ("x", "y", "z")), "names"
        )
        straight = F.sqrt(sum(((F.col(c) - F.col(f"{c}2")) ** 2 for c in ("x", "y", "z")), F.lit(0.0)))
        pairs = around.join(others, ["kind", "cell_x", "cell_y", "cell_z"]).select(*place, straight.alias("straight"), F.explode("names").alias("neighbour"))
        order = F.row_number().over(Window.partitionBy(*place).orderBy("straight", "neighbour"))
        kept = pairs.withColumn("order", order).where(F.col("order") <= count + 1)
        found = kept.groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("straight", "neighbour"))).alias("found"))
        found = stored(found, "nearest-positions")
        last = width >= 2 * RADIUS_KM
        certain = (F.size("found") > count) & (F.element_at("found", -1)["straight"] <= width)
        done.append(found if last else found.where(certain))
        open_ = found.where(~certain).select(*place)
        if last or open_.isEmpty():
            break
        width *= GROWTH

    settled = done[0]
    for more in done[1:]:
        settled = settled.unionByName(more)
    others = F.slice(F.filter("found", lambda f: f["neighbour"] != F.col("name")), 1, count)
    rows = points.join(settled, place).select("name", F.posexplode(others).alias("at", "near"))
    distance = 2 * RADIUS_KM * F.asin(F.least(F.lit(1.0), F.col("near.straight") / (2 * RADIUS_KM)))
    return rows.select("name", (F.col("at") + 1).alias("rank"), F.col("near.neighbour").alias("neighbour"), distance.alias("distance_km"))
