"""Token counts by a count-only Viterbi search over a unigram vocabulary.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character.  Dynamic programming keeps, per position, only the best score and
its number of pieces.  Of equal scores the one whose last piece starts first
wins, as in the tokenizer library; a character outside of the vocabulary counts
as its UTF-8 bytes.  Blanks are written as a mark and counted like any other
character.  No piece has a mark after another character, a line feed or a tab, so
words with the blanks before them are counted on their own.

The pieces are those of a sentencepiece model; their scores are log-probabilities
estimated from how often the model uses them in all documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stockcast.llm.batches import make_room, text_slices

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 800_000
#: Different words counted before the model splits them, and uses that every piece has besides those counted.
COUNTED_WORDS, UNSEEN_USES = 200_000, 0.5

_WORD = re.compile(rb"\x20*[^\x20\n\t]+|\x20+|[\n\t]")


def words_of(text: bytes) -> list[bytes]:
    """The words with the blanks before them, line feeds and tabs of a text; as
    for the model, a blank comes before any text, and the mark is a blank."""
    return _WORD.findall(b" " + text.replace(BLANK.encode(), b" ")) if text else []


class WordCounter(dict):
    """Maps a word with the blanks before it (UTF-8) to its number of pieces."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: bytes) -> int:
        make_room(self, REMEMBERED_WORDS)
        self[word] = n = self.count(word.decode("utf-8", "replace").replace(" ", BLANK))
        return n

    def count(self, text: str) -> int:
        best, count = [0.0], [0]
        top, pieces, shortest = -math.inf, 0, 2
        # Pieces come by their end, the longest first; the last one only closes the text.
        for last, (length, score) in chain(self.pieces.iter(text), [(len(text), (1, 0.0))]):
            while len(best) <= last:
                if shortest > 1 and best[-1] + self.unknown > top:
                    top, pieces = best[-1] + self.unknown, count[-1] + len(text[len(best) - 1].encode())
                best.append(top)
                count.append(pieces)
                top, shortest = -math.inf, 2
            shortest = length
            if (value := best[last + 1 - length] + score) > top:
                top, pieces = value, count[last + 1 - length] + 1
        return count[-1]


def learn_scores(docs: DataFrame, model: bytes) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model with their log-probabilities
    in all documents, by the model's own splits."""
    shared, pieces = docs.sparkSession.sparkContext.broadcast(model), SentencePieceProcessor(model_proto=model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = SentencePieceProcessor(model_proto=shared.value)
        uses, words = [0] * splitter.get_piece_size(), Counter()

        def split() -> None:
            counted = iter(words.items())
            while some := list(islice(counted, 10_000)):
                strings = [word.decode("utf-8", "replace") for word, _ in some]
                # The model puts a blank before any text; a line feed keeps it from words that have none.
                whole = [s[0] == " " and len(s) > 1 for s in strings]
                ids = splitter.encode([s[1:] if w else "\n" + s for s, w in zip(strings, whole, strict=True)], num_threads=1)
                for (_, times), found, w in zip(some, ids, whole, strict=True):
                    for i in found if w else found[2:]:
                        uses[i] += times
            words.clear()

        for _, texts in text_slices(batches):
            for text in texts:
                words.update(words_of(text))
            if len(words) > COUNTED_WORDS:
                split()
        split()
        used = [i for i, times in enumerate(uses) if times]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([uses[i] for i in used], pa.int64())], ["piece", "uses"])

    rows = docs.select("text").mapInArrow(run, "piece long, uses long").groupBy("piece").sum("uses").collect()
    uses = np.full(pieces.get_piece_size(), UNSEEN_USES)
    for piece, times in rows:
        uses[piece] += times
    scores = np.log(uses / uses.sum())
    return [(pieces.id_to_piece(i), float(scores[i])) for i in range(len(uses))
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id``, ``n_tokens`` of every whole text.  NULL and empty texts have
    none; repeated rows give the same; other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(shared.value)
        for rows, texts in text_slices(batches):
            counts = np.array([sum(map(counter.__getitem__, words_of(t))) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(counts)], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")
