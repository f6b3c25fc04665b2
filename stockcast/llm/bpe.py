"""Byte-pair encoding of words, and decoding.

A word starts as one symbol per byte, the last one marked as word end.  A
priority queue holds every adjacent pair that has a merge rule, lowest rank
first and leftmost first among equals; symbols form a doubly linked list, so a
merge replaces two neighbours in constant time and queues the two pairs it
creates.  Entries whose symbols have changed since they were queued are stale
and are skipped.  Decoding joins the vocabulary strings of the ids.

White space separates words and is itself dropped, so a text's ids are the ids
of its words in order.  Each worker keeps the ids of words it has met in a
bounded table; which words are in it never changes a result.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from stockcast.llm.batches import int_lists, make_room, text_slices

#: Words remembered by one worker (some 200 bytes each).
REMEMBERED_WORDS = 800_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next character from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a blank-free piece of text (UTF-8) to its packed int32 ids."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(pattern).findall
        self.split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + suffix] for s in symbols]
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        self.rank = {(a << 32) | b: rank for rank, (a, b, _) in enumerate(self.rules)}
        self.words: dict[bytes, bytes] = {}

    def __missing__(self, piece: bytes) -> bytes:
        if piece.isalpha():  # ASCII letters only: one word
            word = piece.lower()
            packed = self[word] if word != piece else array("i", self.merge(word)).tobytes()
        else:
            packed = b"".join(self.mixed(piece.decode("utf-8", "replace")))
        make_room(self, REMEMBERED_WORDS)
        self[piece] = packed
        return packed

    def mixed(self, text: str) -> Iterator[bytes]:
        """The packed ids of each word and special token of a piece."""
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                yield array("i", [self.special[part]]).tobytes()
                continue
            for word in map(str.encode, self.split_words(self.normal(part))):
                if word.isalpha():
                    yield self[word]
                    continue
                if word not in self.words:
                    make_room(self.words, REMEMBERED_WORDS // 4)
                    self.words[word] = array("i", self.merge(word)).tobytes()
                yield self.words[word]

    def split_words(self, text: str) -> list[str]:
        """The words of a piece.  Which characters are letters depends on the
        Unicode version beyond the Latin, Greek and Cyrillic blocks; there the
        tokenizer's own splitter decides."""
        if not text or max(text) < "\u0530":
            return self.find_words(text)
        return [word for word, _ in self.split(text)]

    @staticmethod
    def normal(text: str) -> str:
        """Composed characters, each in lower case on its own."""
        if text.isascii():
            return text.lower()
        return "".join(map(str.lower, unicodedata.normalize("NFC", text)))

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.final[word[-1]]
        n, rank, rules = len(symbols), self.rank.get, self.rules
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [r * n + i for i in range(n - 1) if (r := rank((symbols[i] << 32) | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            r, i = divmod(heapq.heappop(queue), n)
            a, b, both = rules[r]
            j = right[i]
            if symbols[i] != a or j == n or symbols[j] != b:
                continue
            symbols[i], symbols[j] = both, -1
            right[i] = after = right[j]
            if after < n:
                left[after] = i
                if (r := rank((both << 32) | symbols[after])) is not None:
                    heapq.heappush(queue, r * n + i)
            if (before := left[i]) >= 0 and (r := rank((symbols[before] << 32) | both)) is not None:
                heapq.heappush(queue, r * n + before)
        return [s for s in symbols if s >= 0]


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def _encoded(batches: Iterable[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    ids_of = _encoder(tokenizer_json).__getitem__
    for rows, texts in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), int_lists([b"".join(map(ids_of, t.split())) for t in texts])], ["doc_id", "token_ids"])


def _decoded(batches: Iterable[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    spec = json.loads(tokenizer_json)
    strings = {i: s for s, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    vocabulary = pa.array([strings.get(i, "") for i in range(max(strings) + 1)])
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            ids = rows.column(1)
            counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            words = pc.take(vocabulary, ids.flatten())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), words)
            yield pa.RecordBatch.from_arrays([rows.column(0), ids, pc.binary_join(lists, " ")], ["doc_id", "token_ids", "decoded"])


def encode(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``token_ids`` of every whole text, one row per input row.

    ``tokenizer_json`` is the content of the tokenizer's description file.  A
    NULL or blank text has no ids; a NULL id is kept; repeated rows stay
    repeated; other columns are not read, so their names cannot clash.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        lambda batches: _encoded(batches, spec.value), f"doc_id {kind}, token_ids array<int>")


def decode(tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``token_ids``, ``decoded``: the vocabulary strings of the
    ids, special ones included, joined by single blanks; no ids give ''.
    A NULL list counts as empty."""
    spec = tokens.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(
        lambda batches: _decoded(batches, spec.value), f"doc_id {kind}, token_ids array<int>, decoded string")


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encode`` and ``decode`` in one pass: each slice of texts is decoded
    by the worker that encoded it, so a core needs one worker, not two."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, spec.value), spec.value), f"doc_id {kind}, token_ids array<int>, decoded string")
