"""Approximate nearest neighbours by cross-polytope hashing with multiprobe and exact reranking.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform) turns each unit
vector, and the signed axis nearest to the result is its bucket.  Each table has a rotation of
its own.  Every row goes to its one bucket per table; a query also probes the buckets of its
next nearest axes.  Within a bucket the true cosines are computed in double precision, and only
a query's best few leave it.

Bucket sizes are counted first (at most two per dimension and table).  A bucket beyond ``CELL``
rows or queries is dealt into blocks, and every block of rows meets every block of queries.

Defined results: vectors that are null or zero, hold null or non-finite components or have
another length than most take no part; ties go to the smaller id; equal vectors are all
candidates; a query that its probes leave with fewer than ``k`` neighbours is compared with
all rows; only the named columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

TABLES = 16
PROBES = 8
CELL = 20_000
# Buckets are numbered TABLE * table + axis.
TABLE = 1_000_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation number ``table`` of each row, padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        turned, step = turned * flip, 1
        while step < size:
            pairs = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(turned), size)
            step *= 2
    return turned


def buckets(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each rotated vector, nearest first."""
    turned = rotate(vectors, table)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def _usable(vectors: DataFrame, is_query: Column, vector: str, key: str) -> DataFrame:
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        "vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x <> 0)")
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def _hashed(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """Each row with the buckets it belongs to or probes, as TABLE * table + axis."""
    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data = np.array(batch.column(1).to_pylist())
                codes = np.concatenate([buckets(data, t, probes) + TABLE * t for t in range(tables)], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes), pa.list_(pa.int64()))], names=["id", "vector", "codes"])

    return (rows.mapInArrow(hash_, "id long, vector array<double>, codes array<long>")
            .select("id", "vector", F.explode("codes").alias("code")))


def _best(table: pa.Table, k: int) -> pa.Table:
    """For each query of a cell, its ``k`` nearest rows there."""
    ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
    data = np.array(table["vector"].to_pylist())
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    rows, found = np.flatnonzero(~asks), []
    for start in range(0, int(asks.sum()) if len(rows) else 0, 256):
        queries = np.flatnonzero(asks)[start:start + 256]
        scores = data[queries] @ data[rows].T
        scores[ids[queries][:, None] == ids[rows]] = -2.0
        # Equal vectors may differ in the last bits here: take all that could tie, then score
        # each pair on its own.
        least = np.partition(scores, -min(k, len(rows)), axis=1)[:, -min(k, len(rows))]
        for query, line, bound in zip(queries, scores, least):
            near = rows[(line >= bound - 1e-12) & (line > -2.0)]
            exact = (data[near] * data[query]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            found += [(ids[query], i, s) for i, s in zip(ids[near][order], exact[order])]
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def _search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Candidates from rows and queries (id, vector, code) that share a code."""
    def dealt(side: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.col(other) - 1)
        return (side.join(F.broadcast(blocks), "code")
                .select("code", F.pmod(F.xxhash64("id"), own).alias(own), F.explode(every).alias(other), F.lit(asks).alias("asks"), "id", "vector"))

    # At most tables * 2 * dimensions rows.
    blocks = (rows.select("code", F.lit(1).alias("row"), F.lit(0).alias("query"))
              .union(queries.select("code", F.lit(0), F.lit(1))).groupBy("code")
              .agg(F.ceil(F.sum("row") / CELL).alias("row_block"), F.ceil(F.sum("query") / CELL).alias("query_block"))
              .where("row_block > 0 and query_block > 0"))
    cells = dealt(rows, "row_block", "query_block", False).unionByName(dealt(queries, "query_block", "row_block", True))
    return cells.groupBy("code", "row_block", "query_block").applyInArrow(
        lambda table: _best(table, k), "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding", key: str = "vec_id",
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` rows with the largest cosine to each row where ``is_query`` holds, itself
    excepted: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``."""
    rows = _usable(vectors, is_query, vector, key)
    asked = rows.where("asks").select("id", "vector")
    hashed = materialize(_hashed(rows.select("id", "vector"), tables, 1), "buckets")
    found = materialize(_search(hashed, _hashed(asked, tables, probes), k), "neighbours").distinct()

    # Every bucket of one table together holds every row.
    short = asked.join(found.groupBy("query_id").count().where(F.col("count") >= k), F.col("id") == F.col("query_id"), "left_anti")
    axes = F.sequence(F.lit(0).cast("long"), (2 * F.pow(2, F.ceil(F.log2(F.size("vector")))) - 1).cast("long"))
    rest = _search(hashed.where(F.col("code") < TABLE), short.withColumn("code", F.explode(axes)), k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.union(rest).distinct().withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
