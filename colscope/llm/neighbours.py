"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 8
#: Buckets that a query looks into in each table, nearest first.
PROBES = 16
#: Vectors that are compared in one task at a time, on either side.
SLICE_ROWS = 2000


def _rotated(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Pseudo-random rotation: three rounds of random signs and a fast Hadamard transform."""
    size = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.Generator(np.random.PCG64([seed, table])).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        out = out * flip
        width = 1
        while width < size:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(out), size)
            width *= 2
        out /= np.sqrt(size)
    return out


def buckets(vectors: np.ndarray, tables: int, probes: int, seed: int = 0) -> np.ndarray:
    """For each vector and table, the ``probes`` signed axes nearest to the rotated vector.

    An axis is numbered by its position, negative directions after positive ones.
    """
    out = np.empty((len(vectors), tables, probes), dtype=np.int32)
    for table in range(tables):
        turned = _rotated(vectors, table, seed)
        both = np.concatenate([-turned, turned], axis=1)
        out[:, table] = np.argsort(both, axis=1, kind="stable")[:, :probes]
    return out


def _hashed(vectors: DataFrame, tables: int, probes: int | None) -> DataFrame:
    """``(vec_id, embedding, dims, table, bucket)``: a row for each bucket; ``probes=None`` means all of one table."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches):
        for rows in batches:
            for dims, group in rows.groupby(rows["embedding"].str.len()):
                data = np.stack(group["embedding"].to_numpy()).astype(np.float64)
                axes = 2 << max(0, int(dims - 1).bit_length())
                found = buckets(data / np.linalg.norm(data, axis=1, keepdims=True), tables, min(probes or axes, axes))
                places = [[{"table": t, "bucket": int(b)} for t in range(tables) for b in row[t]] for row in found]
                yield pd.DataFrame({"vec_id": group["vec_id"], "embedding": group["embedding"], "dims": dims, "places": places})

    schema = f"vec_id {kind}, embedding array<double>, dims int, places array<struct<table int, bucket int>>"
    return vectors.mapInPandas(run, schema).select("vec_id", "embedding", "dims", F.inline("places"))


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with an id that have a direction, in double precision; repeated rows once."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select("vec_id", values.alias("embedding"))
    return known.where(finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id", "embedding"])


def _closest(k: int):
    """Compare the queries and the vectors of one bucket; each query keeps its ``k`` nearest."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            data, ids = np.stack(right["embedding"].to_numpy()), right["vec_id"].to_numpy()
            for query, vector in zip(left["query_id"], left["embedding"]):
                apart = data - vector
                distance = np.sqrt((apart * apart).sum(axis=1))
                distance[ids == query] = np.inf
                near = np.argpartition(distance, k - 1)[:k] if len(ids) > k else np.arange(len(ids))
                near = np.flatnonzero(distance <= distance[near].max())
                near = near[np.lexsort((ids[near], distance[near]))][:k]
                near = near[distance[near] < np.inf]
                found["query_id"] += [query] * len(near)
                found["vec_id"] += ids[near].tolist()
                found["score"] += distance[near].tolist()
        return pd.DataFrame(found)

    return run


def _search(queries: DataFrame, vectors: DataFrame, k: int, tables: int, probes: int | None) -> DataFrame:
    """The ``k`` nearest found per query: ``query_id, vec_id, score, rank``."""
    place = ["dims", "table", "bucket"]
    asked, held = _hashed(queries, tables, probes), _hashed(vectors, tables, 1)
    # A full bucket is cut into slices; their number is known from counts, a few rows for each table.
    sizes = held.groupBy(place).agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("slices"))
    asking = asked.groupBy(place).agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("query_slices"))
    cut = F.broadcast(sizes.join(asking, place).checkpoint())
    mine, theirs = F.pmod(F.xxhash64("vec_id"), F.col("query_slices")), F.pmod(F.xxhash64("vec_id"), F.col("slices"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(cut, place).select(
        *place, F.col("vec_id").alias("query_id"), "embedding", mine.cast("int").alias("q"), every("slices").alias("s")
    )
    right = held.join(cut, place).select(*place, "vec_id", "embedding", theirs.cast("int").alias("s"), every("query_slices").alias("q"))
    keys, kind = [*place, "q", "s"], vectors.schema["vec_id"].dataType.simpleString()
    near = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        _closest(k), f"query_id {kind}, vec_id {kind}, score double"
    )
    once = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` vectors with the smallest Euclidean distance to each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id, embedding``; a query is never its own neighbour, and equal
    distances are ranked by ``vec_id``.  Vectors are turned by ``tables`` pseudo-random
    rotations and filed under the nearest signed axis.  A query looks into the ``probes``
    nearest buckets of each table, and everything there is compared with it exactly.
    Queries that find fewer than ``k`` vectors so are compared with all.

    Vectors that are null, zero or hold a null or non-finite value take no part, nor do
    rows without id.  Vectors are only compared with those of the same length.
    """
    asked, held = _usable(queries), _usable(vectors)
    # Of equal vectors, only the k + 1 smallest ids can be among the k nearest of any query.
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    held = held.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    found = _search(asked, held, k, tables, probes).checkpoint()
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    rest = asked.join(full, "vec_id", "left_anti").checkpoint()
    if not rest.isEmpty():
        found = found.join(rest.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(
            _search(rest, held, k, 1, None)
        )
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
