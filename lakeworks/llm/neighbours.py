"""Nearest neighbours by a block matrix join.

Vectors are packed into blocks, and blocks lie on a grid of query groups and
candidate groups. Every block of queries meets every block of candidates in one cell,
as a tile: a product of int8 codes gives all inner products of
the tile with a bound on their error. Pairs whose upper bound stays below the
k-th best lower bound, or below the k-th best score so far, cannot be among the
k nearest; the others are computed from the original vectors in double
precision. Each task keeps the k best of a query over all its tiles in a heap,
and the heaps of all tasks are merged, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import checkpoint_root

QUERIES = 256
CANDIDATES = 1024
#: Queries whose heaps a task holds at once.
HELD = 1 << 15


def _blocks(rows: DataFrame, most: int) -> DataFrame:
    """Rows (vec_id, embedding) packed into blocks of vectors of one length.

    Vectors that are null, zero, or hold a null or a value that is not finite
    are left out, as are rows without vec_id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(size), strict=True)
            return pa.record_batch([pa.array([size]), pa.array([np.array(ids, np.int64).tobytes()]), pa.array([np.concatenate(vectors).tobytes()])], ["size", "ids", "vectors"])

        for batch in batches:
            column = batch.column("embedding")
            values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            for i, vec_id in enumerate(batch.column("vec_id").to_pylist()):
                vector = values[ends[i]:ends[i + 1]]
                if vec_id is None or not column[i].is_valid or not np.isfinite(vector).all() or not vector.any():
                    continue
                waiting.setdefault(len(vector), []).append((vec_id, vector))
                if len(waiting[len(vector)]) == most:
                    yield block(len(vector))
        for size in list(waiting):
            yield block(size)

    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(run, "size long, ids binary, vectors binary")


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale, the length of each vector and of what its code
    leaves out."""
    scale = np.abs(vectors).max(1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors, axis=1), np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def tile(queries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All inner products by int8 codes, and a bound on the error of each."""
    a, a_scale, a_length, a_left = _codes(queries)
    b, b_scale, b_length, b_left = _codes(candidates)
    exact = np.float32 if queries.shape[1] < 1000 else np.float64  # holds sums of int8 products
    product = (a.astype(exact) @ b.T.astype(exact)) * a_scale[:, None] * b_scale
    return product, (np.outer(a_left, b_length) + np.outer(a_length + a_left, b_left)) * (1 + 1e-5) + 1e-6 * np.outer(a_length, b_length)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}

        def found() -> pa.RecordBatch:
            flat = [(q, -i, s) for q, heap in heaps.items() for s, i in heap]
            heaps.clear()
            q, v, s = zip(*flat, strict=True) if flat else ((), (), ())
            return pa.record_batch([pa.array(q, pa.int64()), pa.array(v, pa.int64()), pa.array(s, pa.float64())], ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q_data, c_ids, c_data = (batch.column(c)[row].as_buffer() for c in ("q_ids", "q_vectors", "ids", "vectors"))
                q_ids, c_ids = np.frombuffer(q_ids, np.int64), np.frombuffer(c_ids, np.int64)
                queries, candidates = np.frombuffer(q_data).reshape(len(q_ids), -1), np.frombuffer(c_data).reshape(len(c_ids), -1)
                about, error = tile(queries, candidates)
                own = q_ids[:, None] == c_ids
                low = np.where(own, -np.inf, about - error)
                least = np.partition(low, -k, axis=1)[:, -k] if len(c_ids) > k else np.full(len(q_ids), -np.inf)
                for i, q in enumerate(q_ids.tolist()):
                    heap = heaps.setdefault(q, [])
                    bar = max(least[i], heap[0][0]) if len(heap) == k else least[i]
                    near = np.flatnonzero((about[i] + error[i] >= bar) & ~own[i])
                    scores = (candidates[near] * queries[i]).sum(1)
                    best = np.lexsort((c_ids[near], -scores))[:k]
                    # of equal scores the smaller id is nearer, so ids are negated
                    for entry in zip(scores[best].tolist(), (-c_ids[near][best]).tolist(), strict=True):
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
                        else:
                            break
                if len(heaps) > HELD:
                    yield found()
        yield found()

    return run


def _grid(tasks: int, ratio: float) -> tuple[int, int]:
    """Rows (groups of queries) and columns (groups of candidates) of a grid of
    about ``tasks`` cells. A query is sent to every column and a candidate to every
    row; with ``ratio`` candidates a query, this shape sends the least."""
    columns = min(tasks, max(1, round(math.sqrt(tasks * ratio))))
    return -(-tasks // columns), columns


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, ratio: float = 1) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors (vec_id, embedding) with
    the largest inner product for every query (vec_id, embedding).

    Nearest first, equal scores by smaller vec_id. A query is no neighbour of
    itself: rows with its vec_id are passed over. Only vectors of the query's
    length count. See ``_blocks`` for vectors that take no part. Rows that
    repeat a vec_id are as many neighbours; a repeated query is answered once,
    with its neighbours repeated likewise. ``ratio``, about how many vectors there
    are for a query, only decides how the work is laid out.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    several = spark.sparkContext.defaultParallelism * 2
    rows, columns = _grid(several, ratio)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    group = lambda ids, count: F.pmod(F.xxhash64(ids), F.lit(count)).cast("int")
    blocks = _blocks(vectors, CANDIDATES).select("*", group("ids", columns).alias("column"), every(rows).alias("row"))
    asked = _blocks(queries.coalesce(max(1, several // 8)), QUERIES).select(
        "size", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), group("ids", rows).alias("row"), every(columns).alias("column"))
    tiles = asked.join(blocks, ["row", "column", "size"]).select("q_ids", "q_vectors", "ids", "vectors")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
    merged = tiles.mapInArrow(_search(k), "query_id long, vec_id long, score double").groupBy("query_id").agg(best.alias("best"))
    return merged.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.minus")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), ratio=20)
