"""Ranked lexical search: the documents that match each item of a query set best.

A term's share in a document's score, its *impact*, depends on how often the
document holds it, on the document's length and on how rare the term is.  The
impacts of some documents form a sparse grid of terms by documents.  It is
stored as a compressed quadtree: a cell covers a square of the grid, holds the
largest impact in it, and exists only if the square is not empty.

An item reads the rows of its terms.  Their paths descend the tree together over
ranges of documents: the sum of the paths' maxima bounds what any document of a
range can score, the most promising ranges are split first, and ranges that
cannot reach the best scores found are never opened.  At single documents the
bound is the score itself, so results are exact.

Each task builds trees over its own documents, so no posting leaves the machine
that reads it; only each tree's best documents are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.llm.batches import int_lists, text_slices
from stockcast.llm.decontamination import BETWEEN, UPPER, words_of
from stockcast.llm.stored import stored

#: Terms of items searched for at once; more items take more passes over the documents.
ITEM_TERMS = 500_000
#: Grid points of one tree, which bounds a task's memory.
TREE_POINTS = 1_000_000
#: Ranges split at once.
SPLITS = 256

_PLAIN = bytes.maketrans((UPPER + BETWEEN).encode(), UPPER.lower().encode() + b" " * len(BETWEEN))


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id``, ``n_terms`` (with repeats, all terms), ``terms`` (positions
    in the list) and ``counts`` of every document with a term."""
    number = {t.encode(): i for i, t in enumerate(terms)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            lengths, found, counts = [], [], []
            for text in texts:
                words = text.translate(_PLAIN).split()
                here = Counter(map(number.get, words))
                here.pop(None, None)
                lengths.append(len(words))
                found.append(np.fromiter(here.keys(), np.int32, len(here)).tobytes())
                counts.append(np.fromiter(here.values(), np.int32, len(here)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), int_lists(found), int_lists(counts)],
                ["doc_id", "n_terms", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_terms long, terms array<int>, counts array<int>").where("n_terms > 0")


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of 32-bit numbers."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class ImpactTree:
    """A quadtree over (row, column, impact) points with the largest impact of
    every cell.  Cell 0 is empty and its own child."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.depth = int(max(rows.max(), columns.max())).bit_length()
        code = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(code)
        code, largest = code[order], impacts[order]
        peaks, children = [np.zeros(1, np.int64), largest], [np.zeros((len(code) + 1, 4), np.int32)]
        first_cell, next_cell = 1, len(code) + 1
        for _ in range(self.depth):
            starts = np.flatnonzero(np.concatenate([[True], code[1:] >> np.uint64(2) != code[:-1] >> np.uint64(2)]))
            cells = np.zeros((len(starts), 4), np.int32)
            above = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(code))))
            cells[above, (code & np.uint64(3)).astype(np.intp)] = np.arange(first_cell, next_cell)
            largest, code = np.maximum.reduceat(largest, starts), code[starts] >> np.uint64(2)
            peaks.append(largest)
            children.append(cells)
            first_cell, next_cell = next_cell, next_cell + len(starts)
        self.peak, self.child, self.root = np.concatenate(peaks), np.concatenate(children), next_cell - 1

    def best(self, rows: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns and sums over ``rows`` of the ``k`` columns with the largest
        sums, all that equal the last of them included, none below ``least``."""
        rows = rows[rows >> self.depth == 0]
        paths = np.full((1, len(rows)), self.root, np.int32)
        level, column = np.array([self.depth]), np.zeros(1, np.int64)
        bound = self.peak[paths].sum(1)
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            single = level == 0
            if single.any():
                columns, sums = np.concatenate([columns, column[single]]), np.concatenate([sums, bound[single]])
                if len(sums) >= k:
                    least = max(least, int(np.partition(sums, -k)[-k]))
                    columns, sums = columns[sums >= least], sums[sums >= least]
            open_ = np.flatnonzero(~single & (bound >= least))
            if len(open_) > SPLITS:
                open_ = open_[np.argpartition(-bound[open_], SPLITS)]
            now, later = open_[:SPLITS], open_[SPLITS:]
            half = 2 * ((rows >> np.maximum(level[now, None] - 1, 0)) & 1)
            split = np.concatenate([self.child[paths[now], half], self.child[paths[now], half + 1]])
            sides = np.concatenate([2 * column[now], 2 * column[now] + 1])
            new = self.peak[split].sum(1)
            keep = new >= least
            paths, bound = np.concatenate([split[keep], paths[later]]), np.concatenate([new[keep], bound[later]])
            level = np.concatenate([np.tile(level[now] - 1, 2)[keep], level[later]])
            column = np.concatenate([sides[keep], column[later]])
        return columns, sums


def _tree_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of batches of term counts with a bounded number of counts each
    (a single longer document stays whole)."""
    for batch in batches:
        ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
        cuts = np.flatnonzero(np.diff(ends // TREE_POINTS)) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def _alike_together(terms: np.ndarray, columns: np.ndarray, impacts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Columns in the order of their strongest term, then length: documents that
    match the same items become neighbours and share cells."""
    by_impact = np.lexsort((-impacts, columns))
    first = by_impact[np.flatnonzero(np.diff(columns[by_impact], prepend=-1))]
    strongest = np.full(len(length), np.iinfo(np.int64).max)
    strongest[columns[first]] = terms[first]
    return np.lexsort((length, strongest))


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents of each tree for the items of (item_id, term) rows."""
    wanted = items.toArrow()
    item, term = (wanted.column(c).combine_chunks().dictionary_encode("encode") for c in ("item_id", "term"))
    item_ids = item.dictionary
    counted = stored(term_counts(docs, term.dictionary.to_pylist()), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(term.dictionary), np.int64)
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders[held.column("term").to_numpy()] = held.column("count").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in holders], np.int64)
    # Terms of similar weight become neighbours, which keeps the cells' maxima close to their impacts.
    row = np.empty(len(weight), np.int64)
    row[np.argsort(-weight, kind="stable")] = np.arange(len(weight))
    of_item = item.indices.to_numpy()
    by_item = np.argsort(of_item, kind="stable")
    item_rows = np.split(row[term.indices.to_numpy()[by_item]], np.flatnonzero(np.diff(of_item[by_item])) + 1)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = [1] * len(item_rows)
        for batch in _tree_slices(batches):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            if not len(terms):
                continue
            length = 10 + 90 * batch.column("n_terms").to_numpy() * n_docs // n_terms
            column = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
            impact = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[column]))
            arranged = _alike_together(row[terms], column, impact, length)
            place = np.empty_like(arranged)
            place[arranged] = np.arange(len(arranged))
            tree = ImpactTree(row[terms], place[column], impact)
            items, columns, scores = [], [], []
            for i, rows in enumerate(item_rows):
                found, sums = tree.best(rows, k, least[i])
                found = arranged[found]
                best = np.lexsort((found, -sums))[:k]
                if len(best) == k:
                    least[i] = max(least[i], int(sums[best[-1]]))
                items.append(np.full(len(best), i))
                columns.append(found[best])
                scores.append(sums[best])
            yield pa.RecordBatch.from_arrays(
                [item_ids.take(pa.array(np.concatenate(items))), batch.column("doc_id").take(pa.array(np.concatenate(columns))),
                 pa.array(np.concatenate(scores))], ["item_id", "doc_id", "score"])

    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((items, "item_id"), (docs, "doc_id"))]
    return counted.mapInArrow(search, f"item_id {kinds[0]}, doc_id {kinds[1]}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k``
    documents that score highest for each item, equal scores by ascending
    ``doc_id``; fewer if fewer score above 0.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case, and counts once per item.  NULL and wordless texts match
    nothing.  Rows that share an item id are one item; repeated documents rank
    each on its own.  Other columns are not read.
    """
    terms = stored(items.select("item_id", F.explode(words_of(F.col("text"))).alias("term")).distinct(), "item-terms")
    blocks = max(math.ceil(terms.count() / ITEM_TERMS), 1)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [_rank_block(docs, terms.where(block == b), k) for b in range(blocks)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
