"""Token ids as files of equal-length sequences.

The ids of all documents, in ascending order of document id, form one stream.
Each partition of that order becomes one file in Arrow's stream format whose
record batches hold fixed-size lists: ``input_ids`` (sequences of equal length)
and ``mask`` (false where the last sequence is filled up).  Every batch but the
last has the same number of sequences, so sequence ``i`` is found by division,
and a mapped file gives it without copying.  An index table says where each
document's ids lie.

A task writes to a file name of its own and the index names the files of the
tasks that ended well, so a task that is repeated on another machine leaves
nothing wrong behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockcast.llm.batches import make_room, text_slices

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
#: Pieces of text remembered by one worker (some 200 bytes each).
REMEMBERED_PIECES = 1_000_000

#: Marks that may follow a word; an apostrophe can belong to it.
MARKS = "!\"#$%&()*+,-./:;<=>?@[]^_{|}~"


class TextEncoder(dict):
    """Encodes texts with the tokenizer, remembering pieces between blanks.

    The tokenizer splits before every blank that a visible character follows,
    so such pieces can be encoded on their own.  A text in which a blank is
    followed by white space or nothing is encoded as a whole.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.marks: dict[str, bytes] = {}
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else np.uint32

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def mark_ids(self, marks: str) -> bytes:
        make_room(self.marks, 10_000)
        if marks not in self.marks:
            self.marks[marks] = self.ids(marks)
        return self.marks[marks]

    def __missing__(self, piece: bytes) -> bytes | None:
        text = piece.decode("utf-8", "replace")
        make_room(self, REMEMBERED_PIECES)
        word = text.rstrip(MARKS)
        if not text or text[0].isspace():
            packed = None
        elif word != text and word.isalpha():
            # Letters and the marks after them are split by the tokenizer as well.
            packed = self[word.encode()] + self.mark_ids(text[len(word):])
        else:
            packed = self.ids(" " + text)
        self[piece] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        first, *pieces = text.split(b" ")
        packed = list(map(self.__getitem__, pieces))
        if None in packed:
            return self.ids(text.decode("utf-8", "replace"))
        return self.ids(first.decode("utf-8", "replace")) + b"".join(packed)


_encoders: dict[int, TextEncoder] = {}


def _encoder(tokenizer_json: str) -> TextEncoder:
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


class SequenceWriter:
    """Writes one stream of ids as equal-length sequences, batch by batch."""

    def __init__(self, uri: str, dtype, length: int, per_batch: int):
        store, path = _storage(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.length, self.per_batch, self.dtype = length, per_batch, dtype
        self.schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = store.open_output_stream(path)
        self.writer = pa.ipc.new_stream(self.sink, self.schema)
        self.waiting, self.n_waiting, self.written = [], 0, 0

    def add(self, packed: bytes) -> None:
        self.waiting.append(packed)
        self.n_waiting += len(packed)
        full = self.length * self.per_batch * np.dtype(self.dtype).itemsize
        if self.n_waiting >= full:
            data = b"".join(self.waiting)
            whole = len(data) // full * full
            for at in range(0, whole, full):
                self._write(np.frombuffer(data, self.dtype, full // np.dtype(self.dtype).itemsize, at))
            self.waiting, self.n_waiting = [data[whole:]], len(data) - whole

    def _write(self, ids: np.ndarray) -> None:
        room = -len(ids) % self.length
        mask = np.ones(len(ids) + room, bool)
        mask[len(ids):] = False
        ids = np.concatenate([ids, np.zeros(room, self.dtype)]) if room else ids
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        rest = np.frombuffer(b"".join(self.waiting), self.dtype)
        if len(rest):
            self._write(rest)
        self.writer.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences and the id stream of one file."""

    def __init__(self, uri: str):
        store, path = _storage(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.batches = list(pa.ipc.open_stream(source))
        self.length = self.batches[0].schema.field("input_ids").type.list_size if self.batches else 1
        self.per_batch = self.batches[0].num_rows if self.batches else 1

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids (a view of the file) and mask of sequence ``i``."""
        batch, row = self.batches[i // self.per_batch], i % self.per_batch
        return batch.column(0)[row].values.to_numpy(zero_copy_only=True), batch.column(1)[row].values

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids of the stream from position ``start``."""
        size, parts = self.length * self.per_batch, []
        while count > 0:
            values = self.batches[start // size].column(0).flatten().to_numpy(zero_copy_only=True)
            parts.append(values[start % size:start % size + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.zeros(0, np.uint16)])


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int,
                      length: int = SEQUENCE_LENGTH, per_batch: int = BATCH_SEQUENCES) -> None:
    """Encode every whole text, end each document with ``end_id`` and write
    the files under ``folder`` with the table ``folder/index``: ``file``,
    ``doc_id``, ``position`` (first id in the file), ``n_tokens``.

    A NULL or empty text is just its end id.  Rows with equal ids are ordered
    by text; NULL ids come first.  Other columns are not read.  An empty table
    gives an empty index.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, position = _encoder(spec.value), None, 0
        end = np.array([end_id], encoder.dtype)
        uri = f"{folder}/sequences/{uuid.uuid4().hex}.arrow"
        for rows, texts in text_slices(batches):
            writer = writer or SequenceWriter(uri, encoder.dtype, length, per_batch)
            packed = [encoder.encode(t) + end.tobytes() for t in texts]
            counts = np.array([len(p) // end.itemsize for p in packed])
            for p in packed:
                writer.add(p)
            starts = position + np.cumsum(counts) - counts
            position += int(counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array([uri] * len(texts)), rows.column(0), pa.array(starts), pa.array(counts)],
                                             ["file", "doc_id", "position", "n_tokens"])
        if writer:
            writer.close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, f"file string, doc_id {kind}, position long, n_tokens long")
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``packed``
    (its ids as little-endian unsigned 32-bit integers) of every document,
    read back from the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = lru_cache(maxsize=16)(SequenceFile)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                places = zip(*(rows.column(c).to_pylist() for c in ("file", "position", "n_tokens")), strict=True)
                packed = [opened(uri).ids(start, count).astype("<u4").tobytes() for uri, start, count in places]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("start"), pa.array(packed, pa.binary())],
                                                 ["doc_id", "start", "packed"])

    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.min("doc_id").alias("least"), F.max(F.col("doc_id").isNull()).alias("unnamed"),
                                      F.sum("n_tokens").alias("ids"))
    order = Window.orderBy(F.desc("unnamed"), "least").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("before"))
    kind = index.schema["doc_id"].dataType.simpleString()
    return (index.join(files, "file").select("file", "doc_id", "position", "n_tokens", (F.col("before") + F.col("position")).alias("start"))
            .mapInArrow(run, f"doc_id {kind}, start long, packed binary"))
