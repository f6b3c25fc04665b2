"""Language identification by code length.

For every language a context tree of bytes is learned: how often each byte
follows the previous two, the previous one, and none.  Prediction by partial
matching turns it into probabilities: a byte seen after the longest context
gets its share there; otherwise an escape is paid and the next shorter context
is asked, down to 1/256 for a byte never seen.  The statistics are then frozen,
so the exact number of bits a text takes in each language is a sum over its
bytes, and the language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.batches import text_slices

UNKNOWN = "und"
#: Bytes of one language counted at a time.
COUNTED_BYTES = 4_000_000


def _triples(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The last three bytes at every byte of the texts (two blanks precede each
    text), with the positions where texts begin; the first two of each text's
    values belong to the blanks."""
    data = np.frombuffer(b"  " + b"".join(b"  " + t for t in texts), np.uint8).astype(np.uint32)
    starts = np.cumsum([0, *(len(t) + 2 for t in texts)])
    return (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:], starts


def count_contexts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``triple``, ``n``: how often each byte follows each pair of
    bytes, over every whole text of ``labelled`` with a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}

        def counted(lang: str) -> pa.RecordBatch:
            triples, starts = _triples(waiting.pop(lang))
            own = np.ones(len(triples), bool)
            own[starts[:-1]] = own[starts[:-1] + 1] = False
            times = np.bincount(triples[own])
            seen = np.flatnonzero(times)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(times[seen])],
                                              ["lang", "triple", "n"])

        for rows, texts in text_slices(batches):
            for lang, text in zip(rows.column("lang").to_pylist(), texts, strict=True):
                waiting.setdefault(lang, []).append(text)
            for lang in [x for x, held in waiting.items() if sum(map(len, held)) >= COUNTED_BYTES]:
                yield counted(lang)
        for lang in list(waiting):
            yield counted(lang)

    return (labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
            .mapInArrow(run, "lang string, triple int, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")))


class CodeLengths:
    """Bits per byte in every language, for contexts of two bytes.

    Contexts that no language has seen take no room.  ``place`` gives each seen
    triple its row in ``bits``; any other pays its context's escape (``escape``)
    and the bits of its last two bytes (``pair_bits``).
    """

    def __init__(self, lang: np.ndarray, triple: np.ndarray, n: np.ndarray):
        self.languages = sorted(set(lang.tolist()))
        seen, row = np.unique(triple, return_inverse=True)
        self.place = np.zeros(1 << 24, np.int32)
        self.place[seen] = np.arange(1, len(seen) + 1)
        shape = len(self.languages)
        self.bits = np.zeros((len(seen) + 2, shape), np.float32)  # the last row is for bytes that don't count
        self.pair_bits, self.escape = np.zeros((1 << 16, shape), np.float32), np.zeros((1 << 16, shape), np.float32)
        for k, name in enumerate(self.languages):
            mine = lang == name
            counts = np.bincount(row[mine], n[mine], len(seen))
            pairs = np.bincount(seen & 0xFFFF, counts, 1 << 16).reshape(256, 256)
            single = _mixed(pairs.sum(0)[None], np.full(256, 1 / 256))
            pair = _mixed(pairs, single)
            context, pair = seen >> 8, pair.ravel()
            total, kinds = np.bincount(context, counts, 1 << 16), np.bincount(context, counts > 0, 1 << 16)
            escape = np.where(total == 0, 1, kinds / np.maximum(total + kinds, 1))
            share = np.where(counts > 0, counts / np.maximum(total + kinds, 1)[context], escape[context] * pair[seen & 0xFFFF])
            self.bits[1:-1, k], self.pair_bits[:, k], self.escape[:, k] = -np.log2(share), -np.log2(pair), -np.log2(escape)

    def totals(self, texts: list[bytes]) -> np.ndarray:
        """Bits of every text (rows) in every language (columns)."""
        triples, starts = _triples(texts)
        at = self.place[triples]
        at[starts[:-1]] = at[starts[:-1] + 1] = len(self.bits) - 1
        new = np.flatnonzero(at == 0)
        context, pair, out = triples[new] >> np.uint32(8), triples[new] & np.uint32(0xFFFF), []
        for k in range(len(self.languages)):
            bits = self.bits[:, k][at].astype(np.float64)
            bits[new] = self.escape[context, k] + self.pair_bits[pair, k]
            out.append(np.add.reduceat(bits, starts[:-1]))
        return np.column_stack(out)


def _mixed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of every byte after every context (rows), with the share of
    escapes given to the shorter context."""
    total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    heard = np.maximum(total + kinds, 1)
    return np.where(total == 0, shorter, np.where(counts > 0, counts / heard, kinds / heard * shorter))


_models: dict[int, CodeLengths] = {}


def has_letter(text: bytes) -> bool:
    return re.search(rb"[A-Za-z]", text) is not None or any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1: the language's share of the
    probability) and ``bits_per_byte`` of every whole text.

    ``contexts`` comes from ``count_contexts``; it has at most 256 ** 3 rows a
    language and in practice some ten thousand, however many texts were
    counted, which is why it can be sent to every worker.  A text that is NULL
    or has no letter, and every text if no language was learned, is ``und``
    with score 0.  Equal code lengths go to the first language by name.
    """
    found = contexts.toPandas()
    statistics = tuple(found[c].to_numpy() for c in ("lang", "triple", "n"))
    shared = docs.sparkSession.sparkContext.broadcast(statistics)
    key = shared._jbroadcast.id() if hasattr(shared, "_jbroadcast") else id(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _models:
            _models.clear()
            _models[key] = CodeLengths(*shared.value)
        model = _models[key]
        for rows, texts in text_slices(batches):
            known = np.array([bool(model.languages) and has_letter(t) for t in texts])
            lang, score, rate = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
            if known.any():
                bits = model.totals(texts)
                best = bits.argmin(1)
                least = bits.min(1)
                lang[known] = np.array(model.languages, object)[best[known]]
                score[known] = (1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1))[known]
                rate[known] = (least / np.maximum([len(t) for t in texts], 1))[known]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(lang, pa.string()), pa.array(score), pa.array(rate)],
                                             ["doc_id", "lang_pred", "score", "bits_per_byte"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, bits_per_byte double")
