"""Nearest labelled neighbour by Euclidean distance, exact or approximate.

No pairing of every query with every candidate is formed. Points are placed
in a grid of cubic cells of side h; a query is compared only with the
candidates in its own and the adjacent cells (3^d cells). If the best
distance found is at most h, no closer candidate can lie outside those
cells, so the answer is exact; other queries move to a grid three times
coarser, until every query is settled. Candidates with identical coordinates
are reduced to the smallest id first (it wins any tie among them), and
queries with identical coordinates are solved once, so a dense cluster of
repeated measurements does not multiply the pairs.

Both sides of every join grow with the input, and sizes estimated from compressed
files are far too small. So the joins are told to sort and merge: none sends a
whole side through the driver.

The approximate variant stops at the first level where a query finds any
candidate, skipping the exactness check.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.storage import materialize


def _distance(cols: list[str]) -> F.Column:
    total = None
    for c in cols:
        term = (F.col(f"q_{c}") - F.col(f"c_{c}")) * (F.col(f"q_{c}") - F.col(f"c_{c}"))
        total = term if total is None else total + term
    return F.sqrt(total)


def cell_size(points: DataFrame, cols: list[str]) -> float:
    """Side of cells that hold about two points each where most points lie.

    It comes from the range between the 5 % and 95 % quantiles, so a few far
    outliers don't put all other points into one cell.
    """
    row = points.agg(F.count("*").alias("n"), *[
        F.percentile_approx(c, [0.05, 0.95], 1000).alias(f"r{i}") for i, c in enumerate(cols)]).first()
    volume = math.prod(max(row[f"r{i}"][1] - row[f"r{i}"][0], 1e-9) for i in range(len(cols)))
    return (volume * 2.0 / row["n"]) ** (1.0 / len(cols))


def nearest_neighbour(queries: DataFrame, candidates: DataFrame, id_col: str,
                      cols: list[str], label_col: str, exact: bool = True,
                      growth: float = 3.0) -> DataFrame:
    """For each query row: nearest_id, distance and the candidate's label.

    ``queries`` and ``candidates`` hold ``id_col`` and the non-null
    coordinate columns ``cols``; candidates also hold ``label_col``. Ties in
    distance go to the smaller candidate id. Queries get no row when there
    are no candidates.
    """
    cand = (candidates.groupBy(*cols)
            .agg(F.min_by(F.struct(id_col, label_col), F.col(id_col)).alias("_c"))
            .select(*[F.col(c).alias(f"c_{c}") for c in cols],
                    F.col(f"_c.{id_col}").alias("c_id"), F.col(f"_c.{label_col}").alias("c_label")))
    cand = materialize(cand)
    stats = cand.agg(*[F.min(f"c_{c}").alias(f"lo{i}") for i, c in enumerate(cols)],
                     *[F.max(f"c_{c}").alias(f"hi{i}") for i, c in enumerate(cols)],
                     F.count(F.lit(1)).alias("n")).collect()[0]
    if stats["n"] == 0:
        return queries.sparkSession.createDataFrame(
            [], f"{id_col} long, nearest_id long, distance double, {label_col} string")
    points = queries.select(*cols).distinct().select(*[F.col(c).alias(f"q_{c}") for c in cols])
    pending = materialize(points)
    qstats = pending.agg(*[F.min(f"q_{c}").alias(f"lo{i}") for i, c in enumerate(cols)],
                         *[F.max(f"q_{c}").alias(f"hi{i}") for i, c in enumerate(cols)]).collect()[0]
    if qstats["lo0"] is None:
        return queries.sparkSession.createDataFrame(
            [], f"{id_col} long, nearest_id long, distance double, {label_col} string")
    # The grid is settled for every query once h spans the joint bounding box.
    joint = [max(stats[f"hi{i}"], qstats[f"hi{i}"]) - min(stats[f"lo{i}"], qstats[f"lo{i}"])
             for i in range(len(cols))]
    diameter = max(math.sqrt(sum(s * s for s in joint)), 1e-9)
    h = max(cell_size(cand, [f"c_{c}" for c in cols]), diameter * 1e-6)
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=len(cols))]
    settled = []
    while True:
        last = h >= diameter
        qcells = pending.select("*", *[F.floor(F.col(f"q_{c}") / F.lit(h)).cast("long").alias(f"_b{i}")
                                      for i, c in enumerate(cols)])
        shifts = F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets]))
        probes = qcells.withColumn("_o", shifts).select(
            *[f"q_{c}" for c in cols],
            *[(F.col(f"_b{i}") + F.col("_o")[i]).alias(f"_g{i}") for i in range(len(cols))])
        ccells = cand.select("*", *[F.floor(F.col(f"c_{c}") / F.lit(h)).cast("long").alias(f"_g{i}")
                                   for i, c in enumerate(cols)])
        pairs = probes.join(ccells.hint("merge"), [f"_g{i}" for i in range(len(cols))])
        best = (pairs.withColumn("_d", _distance(cols))
                .groupBy(*[f"q_{c}" for c in cols])
                .agg(F.min_by(F.struct("_d", "c_id", "c_label"), F.struct("_d", "c_id")).alias("_b"))
                .select(*[f"q_{c}" for c in cols], F.col("_b._d").alias("distance"),
                        F.col("_b.c_id").alias("nearest_id"), F.col("_b.c_label").alias(label_col)))
        best = materialize(best)
        done = best if (last or not exact) else best.where(F.col("distance") <= F.lit(h))
        settled.append(done)
        pending = materialize(pending.join(done.select(*[f"q_{c}" for c in cols]).hint("merge"),
                                           [f"q_{c}" for c in cols], "left_anti"))
        if last or pending.limit(1).count() == 0:
            break
        h *= growth
    found = settled[0]
    for s in settled[1:]:
        found = found.unionByName(s)
    keyed = queries.select(id_col, *[F.col(c).alias(f"q_{c}") for c in cols])
    return (keyed.join(found.hint("merge"), [f"q_{c}" for c in cols])
            .select(id_col, "nearest_id", "distance", label_col))
