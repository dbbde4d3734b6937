"""Groups of near-duplicate vectors, found with small-world graphs.

Only vectors with the same label are compared. Equal vectors are taken once, with their
number. The rest of each label is dealt to shards of bounded size at random, and each shard
gets a graph of its own. Every shard's vectors then search the graph of every other shard of
their label, each two shards in one direction only, as a link counts for both its ends.

For some searches of each two shards the true links are computed as well. If the graph missed
too many of them, all searches are repeated with beams twice as wide. Every link is checked
with its cosine in double precision.

A task reports each vector's number of links and one edge to its group within the task, never
the links themselves, so that a large group doesn't make a table of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.small_world import build_graph, layer_sizes, linked_above
from almanac.llm.tasks import as_matrix, is_finite_vector, key_runs, of_usual_length
from almanac.storage import materialize

LEAST_COSINE = 0.93
SHARD_VECTORS = 4096
FIRST_WIDTH = 32
AUDITED = 256
LEAST_RECALL = 0.98
SEARCHES_AT_ONCE = 512

_SHARD = "label string, shard int, shards int, ids array<long>, copies array<long>, vectors binary, links binary"


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's vectors with their graph, as one row."""
    for shard in key_runs(batches, "key"):
        x = _unit(as_matrix(shard.column("embedding")))
        links = b"".join(layer.tobytes() for layer in build_graph(x.astype(np.float32)))
        ids, copies = (shard.column(c).combine_chunks() for c in ("id", "copies"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard.column("label")[0].as_py()]), pa.array([shard.column("shard")[0].as_py()], pa.int32()),
             pa.array([shard.column("shards")[0].as_py()], pa.int32()),
             pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), copies),
             pa.array([x.tobytes()], pa.binary()), pa.array([links], pa.binary())],
            [part.split()[0] for part in _SHARD.split(", ")])


def _read_graph(links: bytes, n: int) -> list[np.ndarray]:
    flat, graph = np.frombuffer(links, np.int32), []
    sizes = layer_sizes(n)
    per_node = len(flat) // (2 * sizes[0] + sum(sizes[1:]))  # the lowest layer has twice the links
    for k, size in enumerate(sizes):
        width = per_node * (2 if k == 0 else 1)
        graph.append(flat[:size * width].reshape(size, width))
        flat = flat[size * width:]
    return graph


def _links(asked: np.ndarray, x: np.ndarray, graph: list[np.ndarray], least: float) -> np.ndarray:
    """Whether each asked vector is linked with each vector of the graph, once the audit passes."""
    small, low = x.astype(np.float32), least - 1e-5
    audited = np.unique(np.linspace(0, len(asked) - 1, AUDITED).astype(int))
    true = asked[audited] @ x.T >= least
    width = FIRST_WIDTH
    while True:
        found = np.zeros((len(asked), len(x)), bool)
        for first in range(0, len(asked), SEARCHES_AT_ONCE):
            some = asked[first:first + SEARCHES_AT_ONCE]
            rows, nodes = linked_above(small, graph, some.astype(np.float32), low, width)
            for part in range(0, len(rows), 1 << 18):
                r, n = rows[part:part + (1 << 18)], nodes[part:part + (1 << 18)]
                close = np.einsum("ij,ij->i", some[r], x[n]) >= least
                found[first + r[close], n[close]] = True
        if (found[audited] & true).sum() >= LEAST_RECALL * true.sum():
            return found
        if width >= len(x):  # beams can't get wider: some vectors can't be reached through the graph
            found[audited] |= true
            return found
        width *= 2


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """group with the groups of each a and b joined; a group's number is its smallest member."""
    while True:
        ga, gb = group[a], group[b]
        apart = ga != gb
        if not apart.any():
            return group
        least = np.minimum(ga, gb)[apart]
        np.minimum.at(group, ga[apart], least)
        np.minimum.at(group, gb[apart], least)
        while (group[group] != group).any():
            group = group[group]


def _search_shards(least: float):
    """For each vector with links between two shards: their number and a member of its group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids, copies, asked_ids, asked_copies = (
                    row[c].values.to_numpy() for c in ("ids", "copies", "asked_ids", "asked_copies"))
                x = np.frombuffer(row["vectors"].as_py()).reshape(len(ids), -1)
                asked = np.frombuffer(row["asked"].as_py()).reshape(len(asked_ids), -1)
                found = _links(asked, x, _read_graph(row["links"].as_py(), len(ids)), least)
                same = row["same"].as_py()
                if same:
                    found |= found.T
                    np.fill_diagonal(found, False)
                    members, offset, counts = ids, 0, found @ copies
                else:
                    members, offset = np.concatenate([asked_ids, ids]), len(asked_ids)
                    counts = np.concatenate([found @ copies, asked_copies @ found])
                group = np.arange(len(members))
                for first in range(0, len(found), SEARCHES_AT_ONCE):
                    rows, nodes = np.nonzero(found[first:first + SEARCHES_AT_ONCE])
                    group = _join_groups(group, rows + first, nodes + offset)
                linked = counts > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(members[linked]), pa.array(counts[linked].astype(np.int64)),
                     pa.array(members[group][linked])], ["id", "links", "member"])
    return run


def shard_graphs(distinct: DataFrame) -> DataFrame:
    """One row with a graph for each shard of the vectors with the same label."""
    sizes = distinct.groupBy("label").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    dealt = (distinct.join(sizes, "label")
             .withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
             .withColumn("key", F.concat_ws("/", "shard", "label")))
    return (dealt.repartition("key").sortWithinPartitions("key", F.xxhash64("id", F.lit(1)))
            .mapInArrow(_build_shards, _SHARD))


def vector_links(distinct: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """id, links and member for each pair of shards in which a vector has links.

    distinct has id, label, copies and embedding, each vector of a label once.
    """
    graphs = materialize(shard_graphs(distinct))
    # Shard i asks the following half of the others, counted in a circle.
    ahead = F.expr("explode(sequence(0, shards div 2))")
    asking = (graphs.select("label", "shards", F.col("shard").alias("own"), F.col("ids").alias("asked_ids"),
                            F.col("copies").alias("asked_copies"), F.col("vectors").alias("asked"), ahead.alias("step"))
              .withColumn("shard", (F.col("own") + F.col("step")) % F.col("shards"))
              .where("step * 2 < shards or own < shard").withColumn("same", F.col("step") == 0)
              .drop("shards", "step"))
    pairs = graphs.agg(F.sum(F.expr("shards + 1") / 2)).first()[0] or 1
    return (asking.join(graphs.drop("shards"), ["label", "shard"])
            .repartition(max(1, int(pairs)), "label", "shard", "own")
            .mapInArrow(_search_shards(least), "id long, links long, member long"))


def near_duplicate_groups(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """n_links, component_id and kept for each row's vector.

    Vectors with the same label link if their cosine is at least that. n_links counts the other
    vectors that one is linked with, component_id is the smallest vec_id that links lead to, and
    kept marks the row with that id. Rows without a label, and vectors that are null, zero, of an
    unusual length or not finite, have no links. Repeated rows stay, and count as one vector.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    usable = of_usual_length(vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite_vector("embedding")
        & F.exists("embedding", lambda x: x != 0)), "embedding").distinct()
    distinct = materialize(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    found = materialize(vector_links(distinct, least))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("member").alias("b")))
    known = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups.withColumnRenamed("vertex", "id"), "id", "left")
             .select("label", "embedding", F.coalesce("root", "id").alias("root"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (vectors.join(known, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
