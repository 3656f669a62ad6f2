"""Where antennas stand: the position in force at a time, and each antenna's nearest neighbours.

Positions come as surveys ``(id, latitude, longitude, valid_from)``. A survey holds until the antenna's next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

EARTH_RADIUS_KM = 6371.0
# Side of the cells that are searched first, and how much larger they get for antennas still without enough neighbours.
FIRST_CELL_KM, CELL_GROWTH = 2.0, 8


def with_position(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows with ``antenna_id`` and ``timestamp``, and the position in force then: ``placed_at, latitude, longitude``."""
    surveys = positions.select(F.col("id").alias("antenna_id"), "latitude", "longitude", F.col("valid_from").alias("placed_at")).distinct()
    until = F.lead("placed_at").over(Window.partitionBy("antenna_id").orderBy("placed_at"))
    held = surveys.withColumn("until", until).alias("held")
    in_force = ((F.col("rows.antenna_id") == F.col("held.antenna_id")) & (F.col("timestamp") >= F.col("placed_at"))
                & (F.col("until").isNull() | (F.col("timestamp") < F.col("until"))))
    return rows.alias("rows").join(held, in_force, "left").select("rows.*", "placed_at", "latitude", "longitude")


def positions_at(positions: DataFrame, instant: Column) -> DataFrame:
    """``id, latitude, longitude`` of the antennas that stand somewhere on earth at an instant."""
    latest = F.max(F.struct("valid_from", "latitude", "longitude")).alias("last")
    held = positions.where(F.col("valid_from") <= instant).groupBy("id").agg(latest).select("id", "last.latitude", "last.longitude")
    return held.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance along the great circle (haversine formula)."""
    half = (F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
            + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(side: float) -> list[Column]:
    """The cube of space that a place lies in; unlike degrees, cubes have no edge at a meridian or pole."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(axis * EARTH_RADIUS_KM / side) for axis in axes]


def nearest_antennas(standing: DataFrame, neighbours: int = 5) -> DataFrame:
    """``id, rank, neighbour_id, distance_km`` of each antenna's nearest others, ties by id.

    Takes ``id, latitude, longitude`` with one row for each antenna. A place is compared with those in its own
    and the 26 cells around it. If enough antennas lie within a cell's side, no other can be nearer, and the place
    is done. The rest, in thinly covered country, is searched again with larger cells. Of antennas at one place only
    the first few by id can matter to others, so a mast with thousands of them adds no more work than any other.
    """
    standing = stored(standing, "standing")
    # An antenna is its own neighbour until the end.
    wanted = neighbours + 1
    place = ["latitude", "longitude"]
    first = Window.partitionBy(*place).orderBy("id")
    near = standing.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= wanted).drop("nth")
    left, done, side = standing.select(*place).distinct(), [], FIRST_CELL_KM
    while True:
        cell = F.array(*_cell(side))
        around = F.explode(F.expr("flatten(flatten(transform(sequence(-1, 1), x -> transform(sequence(-1, 1), y -> "
                                  "transform(sequence(-1, 1), z -> array(own[0] + x, own[1] + y, own[2] + z))))))"))
        seekers = left.withColumn("own", cell).select(*place, around.alias("cell"))
        found = near.select("id", F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"), cell.alias("cell"))
        distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("to_lat"), F.col("to_lon"))
        by_distance = Window.partitionBy(*place).orderBy("distance_km", "id")
        ranked = stored(seekers.join(found, "cell").select(*place, "id", distance.alias("distance_km"))
                        .withColumn("nth", F.row_number().over(by_distance)).where(F.col("nth") <= wanted), "nearest_antennas")
        if side > 2 * EARTH_RADIUS_KM:
            done.append(ranked)
            break
        # The straight line through the earth is what a cell's side measures.
        chord = 2 * EARTH_RADIUS_KM * F.sin(F.col("distance_km") / (2 * EARTH_RADIUS_KM))
        settled = ranked.where((F.col("nth") == wanted) & (chord < side)).select(*place)
        done.append(ranked.join(settled, place, "left_semi"))
        left = stored(left.join(settled, place, "left_anti"), "thinly_covered")
        if left.isEmpty():
            break
        side *= CELL_GROWTH
    lists = done[0]
    for more in done[1:]:
        lists = lists.unionByName(more)
    pairs = standing.join(lists.withColumnRenamed("id", "neighbour_id"), place).where("id <> neighbour_id")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance_km", "neighbour_id"))
    return pairs.select("id", rank.alias("rank"), "neighbour_id", "distance_km").where(F.col("rank") <= neighbours)
