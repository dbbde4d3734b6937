"""Nearest vectors by inner product, with multiprobe p-stable hashing.

Each of several tables rounds a few Gaussian projections of a vector to a bucket.
A query visits its own bucket and then neighbouring ones, in the order in which
they are likely to hold a near vector: by the squared distances of its projections
to the bucket borders. Vectors found in any table are ranked by their exact score.

Largest inner product becomes nearest distance by one more dimension that brings
all stored vectors to the same length. Equal vectors are stored and searched once.
Buckets with many vectors are split into blocks, so that no task gets a whole one.
A query whose buckets hold too few vectors is compared with all of them, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.tasks import broadcast_if_small, key_runs
from almanac.llm.words import mix
from almanac.storage import materialize

TABLES = 2
PROJECTIONS = 6
SLOT_WIDTH = 2.0
PROBES = 240
BLOCK_VECTORS = 20_000
NEAREST = 20
HELD_SCORES = 2_000_000

_STEPS = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of vec_id and embedding (doubles) that can be compared, one per id and vector.

    Left out: null ids, null and zero vectors, vectors with a null or non-finite
    component, and vectors of another length than most.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
                            & F.exists("embedding", lambda x: x != 0))
    size = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    return vectors.where(F.size("embedding") == (size["size"] if size else 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _projections(size: int, table: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1000 + table)
    return rng.standard_normal((size + 1, PROJECTIONS)), rng.uniform(0, SLOT_WIDTH, PROJECTIONS)


def _bucket_codes(slots: np.ndarray, table: int) -> np.ndarray:
    """One number per bucket from its slot numbers along the last axis."""
    code = np.full(slots.shape[:-1], table + 1, np.uint64)
    for k in range(PROJECTIONS):
        code = mix(code * np.uint64(31) + slots[..., k].astype(np.int64).astype(np.uint64))
    return code.view(np.int64)


def _hash_vectors(longest: float):
    """Bucket of each stored vector in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("embedding")) / longest
            rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", x, x)))
            for table in range(TABLES):
                a, b = _projections(x.shape[1], table)
                slots = np.floor((x @ a[:-1] + rest[:, None] * a[-1] + b) / SLOT_WIDTH)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(_bucket_codes(slots, table))],
                    [*batch.schema.names, "bucket"])
    return run


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The buckets that each query visits."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            x = _matrix(part.column("embedding"))
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            for table in range(TABLES):
                a, b = _projections(x.shape[1], table)
                place = (x @ a[:-1] + b) / SLOT_WIDTH
                own = np.floor(place)
                inside = place - own
                costs = np.stack([inside ** 2, np.zeros_like(inside), (1 - inside) ** 2], axis=2)
                cost = sum(costs[:, k, _STEPS[:, k] + 1] for k in range(PROJECTIONS))
                best = np.argpartition(cost, PROBES, axis=1)[:, :PROBES]
                codes = _bucket_codes(own[:, None, :] + _STEPS[best], table)
                rows = np.repeat(np.arange(part.num_rows), PROBES)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vector").take(pa.array(rows)), pa.array(codes.ravel())],
                    ["vector", "bucket"])


def _best(query, vec_id, score, count):
    """Each query's count highest scores, with all ties of the last one."""
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    fresh = np.ones(len(query), bool)
    fresh[1:] = (query[1:] != query[:-1]) | (vec_id[1:] != vec_id[:-1])
    query, vec_id, score = query[fresh], vec_id[fresh], score[fresh]
    start = np.searchsorted(query, query, "left")
    last = np.minimum(start + count - 1, np.searchsorted(query, query, "right") - 1)
    keep = score >= score[last] if len(score) else fresh
    return query[keep], vec_id[keep], score[keep]


def _score_blocks(count: int):
    """Exact scores of each block's queries and stored vectors; the best of the whole task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def give() -> pa.RecordBatch:
            best = _best(*map(np.concatenate, zip(*found)), count)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "vec_id", "score"])

        for block in key_runs(batches, "block"):
            asked = block.filter(pa.compute.is_null(block.column("ids")))
            stored = block.filter(pa.compute.is_valid(block.column("ids")))
            if not asked.num_rows or not stored.num_rows:
                continue
            ids = stored.column("ids").combine_chunks()
            sizes = np.diff(ids.offsets.to_numpy())
            flat, of = ids.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
            x, names = _matrix(stored.column("embedding")), asked.column("vector").to_numpy()
            q = _matrix(asked.column("embedding"))
            for first in range(0, len(q), 256):
                scores = q[first:first + 256] @ x.T
                k = min(count, scores.shape[1]) - 1
                limit = -np.partition(-scores, k, axis=1)[:, k]
                row, column = np.nonzero(scores >= limit[:, None])
                repeat = sizes[column]
                starts = np.cumsum(sizes) - sizes
                at = np.repeat(starts[column] - (np.cumsum(repeat) - repeat), repeat) + np.arange(repeat.sum())
                found.append((np.repeat(names[first:first + 256][row], repeat), flat[at],
                              np.repeat(scores[row, column], repeat)))
                held += len(at)
            if held > HELD_SCORES:
                found, held = [_best(*map(np.concatenate, zip(*found)), count)], 0
                held = len(found[0][0])
                if held > HELD_SCORES // 2:
                    yield give()
                    found, held = [], 0
        if found:
            yield give()
    return run


def _scored(stored: DataFrame, visits: DataFrame, count: int) -> DataFrame:
    """query, vec_id and score of each block's best pairs of a visiting query and a stored vector."""
    return (stored.select("vector", "embedding", "ids", "block")
            .unionByName(visits.select("vector", "embedding", F.lit(None).cast("array<long>").alias("ids"), "block"))
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(_score_blocks(count), "query long, vec_id long, score double")
            .groupBy("query", "vec_id").agg(F.max("score").alias("score")))


def _scored_with_all(distinct: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The same for few queries and every stored vector."""
    blocks = -(-distinct.count() // BLOCK_VECTORS)
    stored = distinct.withColumn("block", F.pmod("vector", F.lit(blocks)))
    return _scored(stored, queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))), count)


def nearest_vectors(vectors: DataFrame, is_query, count: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score of each query's count nearest other vectors.

    is_query is a condition on vec_id. Ranks follow the inner product, highest
    first, then the smaller vec_id. All stored vectors are searched; the result
    misses a near one only if no table has it in a visited bucket. A query has
    fewer than count rows only if there are fewer other vectors.
    """
    usable = usable_vectors(vectors).withColumn("vector", F.xxhash64("embedding"))
    usable = materialize(usable)
    # A query needs at most count equal vectors besides itself: those with the smallest ids.
    parts = usable.groupBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part")).agg(
        F.first("embedding").alias("embedding"),
        F.slice(F.array_sort(F.collect_set("vec_id")), 1, count + 1).alias("ids"))
    distinct = materialize(parts.groupBy("vector").agg(
        F.first("embedding").alias("embedding"),
        F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, count + 1).alias("ids")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x))
    longest = distinct.agg(F.max(norm)).first()[0] or 1.0
    schema = "vector long, embedding array<double>, ids array<long>, bucket long"
    index = distinct.mapInArrow(_hash_vectors(longest), schema)
    blocks = broadcast_if_small(materialize(index.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))))
    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    asked = distinct.join(queries.select("vector").distinct(), "vector", "left_semi").select("vector", "embedding")
    visits = (asked.mapInArrow(_probe, "vector long, bucket long")
              .join(blocks, "bucket")
              .select("vector", "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
              .join(asked, "vector")
              .withColumn("block", F.xxhash64("bucket", "part")))
    stored = index.join(blocks, "bucket").withColumn(
        "block", F.xxhash64("bucket", F.pmod(F.col("vector"), F.col("blocks")).cast("int")))
    found = materialize(_scored(stored, visits, count + 1))
    enough = min(count + 1, usable.select("vec_id").distinct().count())
    served = found.groupBy("query").count().where(F.col("count") >= enough).select(F.col("query").alias("vector"))
    short = materialize(asked.join(served, "vector", "left_anti"))
    if not short.isEmpty():
        found = (found.join(short.select(F.col("vector").alias("query")), "query", "left_anti")
                 .unionByName(_scored_with_all(distinct, short, count + 1)))
    nearest = found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, count + 1).alias("near"))
    own = F.filter("near", lambda x: x["vec_id"] != F.col("query_id"))
    return (queries.distinct().join(nearest, F.col("query") == F.col("vector"))
            .select("query_id", F.posexplode(F.slice(own, 1, count)).alias("place", "x"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("x.vec_id").alias("vec_id"),
                    (-F.col("x.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
