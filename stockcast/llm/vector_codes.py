"""Vector code compression: product quantisation in whole numbers.

Vectors are cut into equal parts, and every part becomes the number of the
nearest entry in its position's codebook.  Codebooks are learned on all vectors
by rounds of assigning parts and averaging them.

The distinct parts of a batch, in lexicographic order, form a trie over their
components.  It is walked depth-first, and every node holds the distances of its
prefix to all entries at once, so parts that begin alike share that work; a leaf
takes the nearest entry for all its copies.  A task keeps one weighted sum per
entry and sends only those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.stored import stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components become whole numbers in steps of 1 / SCALE.
SCALE = 1024
#: Tasks that share the rows of one label.
SPREAD = 32


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``whole`` (components as whole numbers) of the
    rows with a vector that has components, all of them finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where((F.size("embedding") > 0) & finite).select("vec_id", "label", scaled.alias("whole"))


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest entry (the first of equals)
    for distinct parts in lexicographic order."""
    size = parts.shape[1]
    shared = np.zeros(len(parts) + 1, np.int64)
    if len(parts) > 1:
        differs = parts[1:] != parts[:-1]
        shared[1:-1] = differs.argmax(1)
    by_component = np.ascontiguousarray(codebook.T)
    # prefix[d]: distances of the first d components on the current path to all entries.
    prefix = np.zeros((size + 1, len(codebook)), np.int64)
    code, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for i, part in enumerate(parts):
        known, branch = shared[i], shared[i + 1]
        steps = part[known:, None] - by_component[known:]
        steps *= steps
        # Nodes down to the next part's branch are kept; the rest of the path leads to this leaf only.
        for depth in range(known, branch):
            np.add(prefix[depth], steps[depth - known], out=prefix[depth + 1])
        kept = max(known, branch)
        distance = prefix[kept] + steps[kept - known:].sum(0)
        code[i] = distance.argmin()
        error[i] = distance[code[i]]
    return code, error


def _assigned(whole: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per position: distinct parts, their copies, codes, errors and each row's distinct part."""
    for part, codebook in zip(np.split(whole, len(codebooks), axis=1), codebooks, strict=True):
        distinct, which, copies = np.unique(part, axis=0, return_inverse=True, return_counts=True)
        yield distinct, copies, *nearest_entries(distinct, codebook), which.ravel()


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("whole").flatten().to_numpy().reshape(batch.num_rows, -1)


def learn_codebooks(whole: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (position, entry, component) after some rounds from the first
    ones.  Entries that no part is nearest to stay as they are."""
    codebooks = first
    for _ in range(rounds):
        def add_up(batches: Iterable[pa.RecordBatch], codebooks=codebooks) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
            for batch in batches:
                for p, (distinct, copies, code, _, _) in enumerate(_assigned(_matrix(batch), codebooks)) if batch.num_rows else ():
                    np.add.at(sums[p], code, distinct * copies[:, None])
                    np.add.at(counts[p], code, copies)
            position, entry = np.nonzero(counts)
            rows = sums[position, entry]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(position), pa.array(entry), pa.array(counts[position, entry]), lists],
                                             ["position", "entry", "n", "sums"])

        partial = whole.select("whole").mapInArrow(add_up, "position long, entry long, n long, sums array<long>")
        totals = partial.groupBy("position", "entry").agg(
            F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(codebooks.shape[2]))).toArrow()
        position, entry, n, *sums = (c.to_numpy() for c in totals.columns)
        codebooks = codebooks.copy()
        codebooks[position, entry] = np.column_stack(sums) // n[:, None]
    return codebooks


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Per row with a usable vector: ``vec_id``, ``code`` (two hex digits a
    part), ``error`` (squared distance to the coded vector in whole steps),
    ``label_error`` (summed over equal labels, NULLs together) and
    ``codebooks_sha256`` (of all entries' components, comma-joined).

    Codebooks start as the parts of the smallest ids.  Vectors that are NULL or
    hold NULL or non-finite components are left out; repeated rows are coded
    alike.  All vectors must have one length, a multiple of ``parts``, and
    components within +-500,000, so that whole-number sums are exact.  An empty
    table gives no rows; other columns are not read.
    """
    whole = stored(whole_vectors(vectors), "whole-vectors")
    start = whole.orderBy("vec_id", "whole").limit(entries).select("whole").toArrow().column("whole").to_pylist()
    if not start:
        return whole.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("long").alias(c) for c in ("error", "label_error")),
                            F.lit("").alias("codebooks_sha256"))
    codebooks = learn_codebooks(whole, np.stack(np.split(np.array(start, np.int64), parts, axis=1)), rounds)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, errors = zip(*((code[which], error[which]) for _, _, code, error, which in _assigned(_matrix(batch), codebooks)), strict=True)
            text = [row.tobytes().hex() for row in np.column_stack(codes).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(text), pa.array(sum(errors))],
                                             ["vec_id", "label", "code", "error"])

    ids, labels = (whole.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    coded = stored(whole.mapInArrow(encode, f"vec_id {ids}, label {labels}, code string, error long"), "vector-codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    # A label that many rows hold is joined in several tasks.
    totals = totals.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = coded.withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(SPREAD)).cast("int"))
    same = spread["label"].eqNullSafe(totals["of_label"]) & (spread["share"] == totals["share"])
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return spread.join(totals, same).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
