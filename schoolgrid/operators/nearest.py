"""Nearest point of another kind, for any number of points.

Targets are counted into square cells, from one degree down to about a
hundred metres.  The search starts at the widest cells and goes down: of the
cells still open for a point, those stay that may hold something nearer than
a target already known.  So each point looks at a few cells per width, however
many targets there are and however far the nearest one is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolgrid.functions.geo import arc_km, distance_km

# Cells per degree, each width a quarter of the one before.
CELLS_PER_DEGREE = [1, 4, 16, 64, 256, 1024]
# Kept in hand for rounding when distances are compared, in km.
SLACK_KM = 1e-6


def _cell(place: Column, per_degree: int) -> Column:
    """The cell of a place; widths are powers of two, so a wider cell's bounds are exact."""
    return F.struct(F.floor(place["latitude"] * per_degree).alias("row"), F.floor(place["longitude"] * per_degree).alias("column"))


def _least_km(place: Column, cell: Column, per_degree: int) -> Column:
    """No place in the cell is nearer than this; holds north of the equator."""
    def gap(at: Column, index: Column) -> Column:
        return F.greatest(index / per_degree - at, at - (index + 1) / per_degree, F.lit(0.0))

    lat = place["latitude"]
    return arc_km(lat, (cell["row"] + 1) / per_degree, gap(lat, cell["row"]), gap(place["longitude"], cell["column"]))


def nearest(points: DataFrame, targets: DataFrame) -> DataFrame:
    """For each row of points the nearest target of its kind: nearest_line_no and distance_km.

    points and targets: line_no, kind, latitude and longitude, all in one
    country north of the equator.  Ties go to the lowest line_no.  Without any
    target of the kind both are null.
    """
    place = F.struct("latitude", "longitude").alias("place")
    spots = targets.groupBy("kind", place).agg(F.min("line_no").alias("nearest_line_no"))
    asking = points.select("kind", place).distinct()
    of_place = Window.partitionBy("kind", "place")

    wider = None
    for per_degree in CELLS_PER_DEGREE:
        cell = _cell(F.col("place"), per_degree)
        parent = [_cell(F.col("place"), wider).alias("cell")] if wider else []
        # The cell's own columns, under names that differ from those of the asking side.
        cells = spots.groupBy("kind", *parent, cell.alias("inner")).agg(F.min("place").alias("known"))
        asking = (asking.join(cells, ["kind", *(["cell"] if wider else [])])
                  .withColumn("known_km", F.min(distance_km(F.col("place"), F.col("known"))).over(of_place))
                  .where(_least_km(F.col("place"), F.col("inner"), per_degree) <= F.col("known_km") + SLACK_KM)
                  .select("kind", "place", F.col("inner").alias("cell")))
        wider = per_degree

    last = spots.select("kind", _cell(F.col("place"), wider).alias("cell"), F.col("place").alias("spot"), "nearest_line_no")
    best = F.min(F.struct(distance_km(F.col("place"), F.col("spot")).alias("distance_km"), "nearest_line_no"))
    found = asking.join(last, ["kind", "cell"]).groupBy("kind", "place").agg(best.alias("best"))
    return (points.select("line_no", "kind", place).join(found, ["kind", "place"], "left")
            .select("line_no", "kind", "best.nearest_line_no", "best.distance_km"))
