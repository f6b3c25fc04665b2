"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of their components after rotations that
are learned so that signs lose little.  Near vectors have codes that differ in
few bits.  A code is split into bytes and every byte position is an index of its
own.  If two codes differ in at most ``radius`` bits, then in some byte they
differ in at most ``radius / bytes``, so looking up the near values of every byte
finds all codes within the radius.  Those are compared in full, and the vectors
of the ones that lie within it are ranked by their inner product.

The radius comes from the data: some queries are first compared with all
vectors, and the radius is taken wide enough for nearly all of their true
neighbours.

A query that finds too few vectors within the radius is searched again without
one.  Vectors and queries are dealt into blocks of bounded size.  A task indexes one
block of vectors and answers one block of queries, so no task grows with the
table, and copies of one vector are spread like all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.llm.stored import stored

#: Vectors that the rotations are learned on, and bits of a code (at least one per component).
SAMPLE, BITS = 4096, 128
#: Queries compared with all vectors to find the radius, and the share of their neighbours it must hold.
TRIALS, WANTED = 200, 0.97
#: Vectors and queries of one task.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 8_192

#: NEAR[t][v]: the byte values that differ from ``v`` in at most ``t`` bits.
_BYTES = np.arange(256, dtype=np.uint8)
_APART = np.bitwise_count(_BYTES[:, None] ^ _BYTES)
NEAR = [[np.flatnonzero(row <= t) for row in _APART] for t in range(9)]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared: an
    id, finite components and not all of them zero.  Of several rows with one id
    the smallest vector counts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return (vectors.where(F.col("vec_id").isNotNull() & finite & some)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("embedding").cast("array<double>")).alias("vector")))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def learn_rotations(sample: np.ndarray, bits: int = BITS, rounds: int = 20) -> np.ndarray:
    """Rotations side by side, each turned step by step to bring the sample
    closer to the corners that its signs point at."""
    size = sample.shape[1]
    turns = []
    for i in range(max(bits // size, 1)):
        turn = np.linalg.qr(np.random.default_rng(i).normal(size=(size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(sample @ turn > 0, 1.0, -1.0).T @ sample)
            turn = (left @ right).T
        turns.append(turn)
    return np.hstack(turns)


def codes_of(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotations > 0, axis=1)


def _bits_apart(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(1, dtype=np.int64)


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, computed alike for equal vectors."""
    return (vectors * query).sum(1)


class MultiIndex:
    """An index of a block of codes for every byte position."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        each, more = divmod(radius, len(code))
        seen = np.zeros(len(self.codes), bool)
        for i, value in enumerate(code):
            # Only the first ``more + 1`` positions need the wider search.
            apart = min(each if i <= more else each - 1, 8)
            if apart >= 0:
                order, starts = self.order[i], self.starts[i]
                for near in NEAR[apart][value]:
                    seen[order[starts[near]:starts[near + 1]]] = True
        found = np.flatnonzero(seen)
        return found[_bits_apart(self.codes[found], code) <= radius]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, equal ones by id."""
    if len(scores) > k:
        last = np.partition(scores, -k)[-k]
        some = np.flatnonzero(scores >= last)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def find_radius(indexed: DataFrame, queries: pa.Table, rotations: np.ndarray, k: int, wanted: float = WANTED) -> int:
    """Bits within which the share ``wanted`` of the queries' true neighbours lie."""
    query_ids, asked = queries.column("vec_id").to_numpy(), _matrix(queries.column("vector"))
    asked_codes = codes_of(asked, rotations)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            codes = codes_of(vectors, rotations)
            scores, out = vectors @ asked.T, []
            for i, own in enumerate(query_ids):
                score = np.where(ids == own, -np.inf, scores[:, i])
                best = _best(score, ids, k)
                best = best[score[best] > -np.inf]
                out.append((np.full(len(best), i), ids[best], score[best], _bits_apart(codes[best], asked_codes[i])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["trial", "vec_id", "score", "apart"])

    found = indexed.mapInArrow(compare, "trial long, vec_id long, score double, apart long")
    order = Window.partitionBy("trial").orderBy(F.desc("score"), "vec_id")
    apart = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).groupBy("apart").count().orderBy("apart").collect()
    total, reached = sum(r["count"] for r in apart), 0
    for r in apart:
        reached += r["count"]
        if reached >= wanted * total:
            return r["apart"]
    return 0


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, wanted: float = WANTED) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product)
    of the ``k`` nearest other vectors found for each vector that ``is_query``
    (a condition on ``vec_id``) selects; all, if there are fewer.

    Vectors that are NULL or zero or hold NULL or non-finite components take no
    part, nor do rows without an id; rows that share an id count once.  Equal
    scores are ranked by id.  All vectors must have one length; ids are whole
    numbers.  Other columns are not read.
    """
    known = stored(usable(vectors), "vectors")
    queries = known.where(is_query)
    n_vectors, n_queries = known.count(), queries.count()
    if not n_queries:
        return known.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    rotations = learn_rotations(_matrix(known.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow().column("vector")))
    radius = find_radius(known, queries.orderBy(F.xxhash64("vec_id")).limit(TRIALS).toArrow(), rotations, k, wanted)
    found = stored(_search_blocks(known, n_vectors, queries, n_queries, rotations, radius, k), "neighbours")
    # The few queries with too little within the radius search all codes.
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, n_vectors - 1)).select(F.col("query_id").alias("vec_id"))
    alone = stored(queries.join(enough, "vec_id", "left_anti"), "far-queries")
    n_alone = alone.count()
    if n_alone:
        wider = _search_blocks(known, n_vectors, alone, n_alone, rotations, 8 * rotations.shape[1], k)
        found = found.join(alone.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(wider)
    return found.select("query_id", "rank", "vec_id", "score")


def _search_blocks(vectors: DataFrame, n_vectors: int, queries: DataFrame, n_queries: int, rotations: np.ndarray,
                   radius: int, k: int) -> DataFrame:
    """The ``k`` best vectors within the radius of each query, every block of
    queries against every block of vectors."""
    vector_blocks, query_blocks = math.ceil(n_vectors / VECTOR_BLOCK), math.ceil(n_queries / QUERY_BLOCK)

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        """Rows in blocks of their own, copied to every block of the other side."""
        return frame.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))}).groupBy("vector_block", "query_block")

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = (t.column("vec_id").to_numpy() for t in (block, asked))
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(ids) and len(query_ids):
            block_vectors, query_vectors = _matrix(block.column("vector")), _matrix(asked.column("vector"))
            index = MultiIndex(codes_of(block_vectors, rotations))
            for own, vector, code in zip(query_ids, query_vectors, codes_of(query_vectors, rotations), strict=True):
                near = index.within(code, radius)
                near = near[ids[near] != own]
                score = _scores(block_vectors[near], vector)
                best = _best(score, ids[near], k)
                out.append((np.full(len(best), own), ids[near[best]], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

    found = (dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks)
             .cogroup(dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
