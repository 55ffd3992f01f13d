"""Exact nearest neighbours in few dimensions.

Space is cut into cells of about equal numbers of points, level by level. A search descends the
levels: the far side of a cell that holds enough points bounds how far the nearest ones can be,
and cells that lie wholly beyond that bound are left out. Only cells that survive to the last
level are compared point by point.

Equal points are searched once, and only as many of them are kept as can be anyone's neighbours.
So neither a dense region nor a much repeated point is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.prefix import quantile_buckets
from txrisk.sources.workspace import materialize

#: Points of a cell that is not cut further, and parts into which a larger one is cut.
CELL_POINTS, WAYS = 256, 8
#: Rounding must not leave out a cell that touches the bound.
SLACK = 1 + 1e-9


def _sum(terms: list[Column]) -> Column:
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def _cells(points: DataFrame, dims: list[str], cell_points: int) -> tuple[DataFrame, list[DataFrame]]:
    """``points`` with the ``__cell`` each lies in, and for each level the cells with their
    parents, number of ids and bounds."""
    bounds = [f(c).alias(f"__{f.__name__}_{c}") for c in dims for f in (F.min, F.max)]
    points, levels = points.withColumn("__cell", F.lit(0).cast("long")), []
    while True:
        cells = materialize(points.groupBy("__cell").agg(F.count("*").alias("__points"), F.sum(F.size("__ids")).alias("__held"), *bounds))
        levels.append(cells.withColumn("__parent", F.expr(f"__cell div {WAYS}")))
        if cells.where(F.col("__points") > cell_points).isEmpty():
            return points, levels
        # Every dimension in turn, so that points equal in some of them are told apart by others.
        cut = quantile_buckets(points.join(cells.select("__cell", "__points"), "__cell"), ["__cell"], dims[(len(levels) - 1) % len(dims)], WAYS)
        part = F.when(F.col("__points") > cell_points, F.col("__bucket")).otherwise(0)
        points = materialize(cut.withColumn("__cell", F.col("__cell") * WAYS + part).drop("__points", "__bucket"))


def nearest(points: DataFrame, row_id: str, dims: Sequence[str], k: int, cell_points: int = CELL_POINTS) -> DataFrame:
    """The ``k`` nearest other rows of each row: ``row_id``, ``neighbour``, ``distance`` and
    ``rank`` from 1; fewer where the table has fewer rows.

    Distances are Euclidean over the ``dims``, which are non-null doubles; at equal distances the
    smaller id is nearer. ``row_id`` is unique. There should be fewer ``dims`` than parts of a cell.
    """
    dims = list(dims)
    rows = points.select(F.col(row_id).alias("__id"), *[(F.col(c) + 0.0).alias(f"__d{i}") for i, c in enumerate(dims)])
    dims = [f"__d{i}" for i in range(len(dims))]
    # Of equal points, the k + 1 smallest ids leave each row k others.
    first = F.row_number().over(Window.partitionBy(*dims).orderBy("__id"))
    places = rows.withColumn("__n", first).where(F.col("__n") <= k + 1).groupBy(*dims).agg(F.sort_array(F.collect_list("__id")).alias("__ids"))
    places = materialize(places.withColumn("__place", F.monotonically_increasing_id()))
    members, levels = _cells(places, dims, cell_points)

    low = [F.greatest(F.col(f"__min_{c}") - F.col(c), F.col(c) - F.col(f"__max_{c}"), F.lit(0.0)) for c in dims]
    high = [F.greatest(F.abs(F.col(f"__min_{c}") - F.col(c)), F.abs(F.col(f"__max_{c}") - F.col(c))) for c in dims]
    search = places.select("__place", *dims, F.lit(0).cast("long").alias("__parent"))
    for cells in levels:
        seen = search.join(cells, "__parent").withColumns({
            "__low": _sum([x * x for x in low]), "__high": F.when(F.col("__held") > k, _sum([x * x for x in high])),
        })
        bound = F.min("__high").over(Window.partitionBy("__place"))
        search = seen.withColumn("__bound", bound).where("__bound IS NULL OR __low <= __bound * %r" % SLACK).select(
            "__place", *dims, F.col("__cell").alias("__parent")
        )

    id_type = dict(points.dtypes)[row_id]

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.explode("__ids").sort_values("__ids")
        ids, to = held["__ids"].to_numpy(), held[dims].to_numpy(np.float64)
        found = []
        for start in range(0, len(asked), 1024):
            part = asked.iloc[start : start + 1024]
            squares = sum((part[f"__by{c}"].to_numpy()[:, None] - to[:, i]) ** 2 for i, c in enumerate(dims))
            near = np.argsort(squares, axis=1, kind="stable")[:, : k + 1]
            found.append(pd.DataFrame({
                "__place": np.repeat(part["__by"].to_numpy(), near.shape[1]), "neighbour": ids[near.ravel()],
                "distance": np.sqrt(np.take_along_axis(squares, near, axis=1).ravel()),
            }))
        return pd.concat(found) if found else pd.DataFrame({"__place": [], "neighbour": [], "distance": []})

    # New names, as both sides come from the same points.
    asked = search.select(F.col("__parent").alias("__at"), F.col("__place").alias("__by"), *[F.col(c).alias(f"__by{c}") for c in dims])
    close = asked.groupBy("__at").cogroup(members.groupBy("__cell")).applyInPandas(
        compare, f"__place long, neighbour {id_type}, distance double"
    )
    order = F.row_number().over(Window.partitionBy("__place").orderBy("distance", "neighbour"))
    close = close.withColumn("__n", order).where(F.col("__n") <= k + 1).groupBy("__place").agg(
        F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias("__near")
    )
    near = rows.join(places.drop("__ids"), dims).join(close, "__place")
    others = F.slice(F.filter("__near", lambda n: n["neighbour"] != F.col("__id")), 1, k)
    return near.select(F.col("__id").alias(row_id), F.posexplode(others).alias("__i", "__n")).select(
        row_id, "__n.neighbour", "__n.distance", (F.col("__i") + 1).alias("rank")
    )
