"""Secret scans: known forms, and strings that look drawn at random.

Known forms (assignments to names such as ``password``, access keys, long
hexadecimal strings) are found by pattern.  Any other long string is put
through a battery of tests against an even use of the alphabet that its
characters suggest:

* chi-squared (as a likelihood ratio): how often it uses each character,
* runs: how often it changes between upper case, lower case and digits,
* serial correlation: whether vowels and consonants follow each other as in words.

Each gives the odds of an even draw against ordinary writing.  Writing reaches
joint odds of x to 1 with a chance of at most 1 / x; the strings of a text are
accepted by a false-discovery rule on these chances that trusts longer strings
more, as they carry more evidence.  Identifiers, embedded files and paths are
random or dense without being secret and are left alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockcast.llm.batches import Words, text_slices

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNMENT_WORDS = (b"password", b"passwd", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")
#: Random or dense, but no secret: universally unique identifiers, and PNG, JPEG, GIF, PDF, ZIP and gzip files in base64.
IDENTIFIER = re.compile(rb"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
FILE_STARTS = (b"iVBORw0KGgo", b"/9j/", b"R0lGODlh", b"R0lGODdh", b"JVBERi0", b"UEsDB", b"H4sI")
#: A path has a plain name among its steps.
PLAIN_STEP = re.compile(rb"(^|/)[a-z]{3,}(/|$)")

#: Upper case, lower case and digits of each encoding, narrowest first.  Signs between them say nothing.
ENCODINGS = {
    "decimal": ("", "", "0123456789"),
    "hex": ("", "abcdef", "0123456789"), "upper-case hex": ("ABCDEF", "", "0123456789"),
    "lower-case letters": ("", ascii_lowercase, ""), "upper-case letters": (ascii_uppercase, "", ""),
    "base32": (ascii_uppercase, "", "234567"), "lower-case base32": ("", ascii_lowercase, "234567"),
    "base36": ("", ascii_lowercase, "0123456789"), "upper-case base36": (ascii_uppercase, "", "0123456789"),
    "letters": (ascii_uppercase, ascii_lowercase, ""), "base64": (ascii_uppercase, ascii_lowercase, "0123456789"),
}
#: Per cent of each letter in English writing: anywhere (the usual figures), and after a vowel and after a consonant (as
#: counted in software manuals).  None is below 0.2, since names and other languages have more of the rare ones.
LETTERS = {
    "anywhere": {"a": 8.2, "b": 1.5, "c": 2.8, "d": 4.3, "e": 12.7, "f": 2.2, "g": 2.0, "h": 6.1, "i": 7.0, "j": 0.2, "k": 0.8, "l": 4.0, "m": 2.4,
                 "n": 6.7, "o": 7.5, "p": 1.9, "q": 0.2, "r": 6.0, "s": 6.3, "t": 9.1, "u": 2.8, "v": 1.0, "w": 2.4, "x": 0.2, "y": 2.0, "z": 0.2},
    "vowel": {"a": 2.0, "b": 2.5, "c": 5.7, "d": 6.0, "e": 2.4, "f": 1.8, "g": 1.9, "h": 0.2, "i": 1.4, "j": 0.2, "k": 0.5, "l": 5.9, "m": 5.1,
              "n": 17.7, "o": 3.0, "p": 2.5, "q": 0.3, "r": 13.8, "s": 8.4, "t": 11.2, "u": 2.8, "v": 1.6, "w": 0.8, "x": 1.7, "y": 0.8, "z": 0.2},
    "consonant": {"a": 10.3, "b": 0.3, "c": 1.7, "d": 2.2, "e": 25.2, "f": 0.5, "g": 2.0, "h": 7.4, "i": 11.3, "j": 0.3, "k": 0.6, "l": 3.8, "m": 0.8,
                  "n": 1.0, "o": 9.4, "p": 1.8, "q": 0.2, "r": 3.5, "s": 4.3, "t": 6.8, "u": 4.1, "v": 0.3, "w": 0.3, "x": 0.2, "y": 2.2, "z": 0.2},
}
#: Chance of upper case, lower case and a digit after each of them, and last at a word's start.
CHANGES = ((0.5, 0.45, 0.05), (0.04, 0.93, 0.03), (0.1, 0.2, 0.7), (0.3, 0.6, 0.1))
#: Largest share of equal pairs among the steps from character to character; counting up and repeating have more.
EQUAL_STEPS = 0.2
FALSE_DISCOVERIES = 0.001

_CASE, _LETTER = np.full(256, 3), np.full(256, 26)
for _case, _characters in enumerate(ENCODINGS["base64"]):
    _CASE[list(_characters.encode())] = _case
    if _case < 2:
        _LETTER[list(_characters.encode())] = range(26)
_LETTER_LOG = {after: np.log(np.array(list(chances.values())) / sum(chances.values())) for after, chances in LETTERS.items()}
#: By the letter before, 26 for none: log chances of the next one.
_NEXT_LOG = np.array([_LETTER_LOG["vowel" if c in "aeiou" else "consonant"] for c in ascii_lowercase] + [_LETTER_LOG["anywhere"]])
_CHANGE_LOG = np.log(CHANGES)


def encoding(token: bytes) -> str:
    """The narrowest encoding that has all letters and digits of the token."""
    used = {chr(b) for b in set(token) if _CASE[b] < 3}
    return next(name for name, cases in ENCODINGS.items() if used <= set("".join(cases)))


def log_odds(token: bytes) -> tuple[float, float, float]:
    """Chi-squared, runs and serial correlation: the log odds of an even use of
    the token's encoding against ordinary writing."""
    data = np.frombuffer(token, np.uint8)
    sizes = np.array([len(c) for c in ENCODINGS[encoding(token)]])
    case, letter = _CASE[data], _LETTER[data]
    before = np.concatenate([[3], case[:-1]])
    case, before, follows = case[case < 3], before[case < 3], np.concatenate([[26], letter[:-1]])[letter < 26]
    letter = letter[letter < 26]
    usual = _NEXT_LOG[26, letter]
    even = float(np.sum(-usual) - np.sum(np.log(sizes[case[case < 2]])))
    serial = float(np.sum(usual - _NEXT_LOG[follows, letter]))
    share = np.log(sizes[case] / sizes.sum())
    if not (case == 1).any():  # words all in capitals change as lower-case ones do
        case, before = np.where(case == 0, 1, case), np.where(before == 0, 1, before)
    runs = float(np.sum(share - _CHANGE_LOG[before, case]))
    return even, runs, serial


def chance_of_writing(token: bytes) -> float:
    """The most that the chance can be that ordinary writing looks so random."""
    if encoding(token) == "decimal":
        return 1.0
    steps = Counter(np.diff(np.frombuffer(token, np.uint8).astype(int)).tolist())
    n = steps.total()
    if n < 2 or sum(c * (c - 1) for c in steps.values()) > EQUAL_STEPS * n * (n - 1):
        return 1.0
    # The encoding was chosen by the token itself, so each has its share of the chance.
    return min(1.0, len(ENCODINGS) * math.exp(-max(sum(log_odds(token)), 0.0)))


def discoveries(tokens: list[bytes], rate: float = FALSE_DISCOVERIES) -> list[int]:
    """Positions of the tokens accepted as random, with at most ``rate`` of
    them expected to be writing.  A token's chance is weighed by its length
    against the mean length."""
    if not tokens:
        return []
    mean = sum(map(len, tokens)) / len(tokens)
    chance = sorted((chance_of_writing(t) * mean / len(t), i) for i, t in enumerate(tokens))
    last = max((k for k, (p, _) in enumerate(chance, 1) if p <= rate * k / len(tokens)), default=0)
    return sorted(i for _, i in chance[:last])


def candidates(piece: bytes) -> Iterator[tuple[int, bytes]]:
    """Position and characters of what may be a random string; a path is looked
    at step by step."""
    for m in CANDIDATE.finditer(piece):
        if IDENTIFIER.fullmatch(m[0]) or m[0].startswith(FILE_STARTS) or piece.endswith(b"base64,", 0, m.start()):
            continue
        steps = re.compile(rb"[^/]{20,}").finditer(m[0]) if PLAIN_STEP.search(m[0]) else [re.match(rb".*", m[0])]
        yield from ((m.start() + step.start(), step[0]) for step in steps)


def _text_spans(text: bytes, pieces: list[tuple[int, bytes]], point) -> list[tuple[int, int, int]]:
    """(start, kind, end) of one text; ``point`` turns a byte position into a code point position."""
    spans = []
    lowered = text.lower()
    if any(w in lowered for w in ASSIGNMENT_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text.decode("utf-8", "replace")) if len(m[2]) >= 8]
    tokens = []
    for at, piece in pieces:
        spans += [(point(at + m.start()), 1, point(at + m.end())) for m in ACCESS.finditer(piece) if len(m[0]) >= 16]
        spans += [(point(at + m.start()), 2, point(at + m.end())) for m in HEX.finditer(piece)]
        tokens += [(at + start, token) for start, token in candidates(piece)]
    for i in discoveries([t for _, t in tokens]):
        lo, hi = point(tokens[i][0]), point(tokens[i][0] + len(tokens[i][1]))
        if not any(start < hi and lo < end for start, _, end in spans):
            spans.append((lo, 3, hi))
    return sorted(spans)


def secret_spans(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """(start, position of the kind in ``KINDS``, end) of every secret in every text, sorted."""
    words = Words(texts)
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    long = np.flatnonzero(words.end - words.start >= 16)
    owner = np.searchsorted(words.text_start, words.start[long], side="right") - 1
    pieces: list[list[tuple[int, bytes]]] = [[] for _ in texts]
    for i, lo, hi in zip(owner.tolist(), words.start[long].tolist(), words.end[long].tolist(), strict=True):
        at = int(words.text_start[i])
        pieces[i].append((lo - at, texts[i][lo - at:hi - at]))
    return [_text_spans(text, pieces[i], lambda b, first=int(words.text_start[i]): int(points[first + b] - points[first]))
            for i, text in enumerate(texts)]


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text: kind, start and end in
    code points (end exclusive), by start, then kind as in ``KINDS``.

    Spans of known forms may overlap each other; random strings are reported
    only where no known form is.  NULL and empty texts have no spans; repeated
    rows give the same; other columns are not read.
    """
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = [[{"kind": KINDS[k], "start": lo, "end": hi} for lo, k, hi in spans] for spans in secret_spans(texts)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(kinds))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def without_spans(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with ``[SECRET]`` for every secret; overlapping ones give one."""
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with all their columns; in ``text`` every secret is
    replaced.  Texts without secrets, NULL included, stay as they are."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = secret_spans(texts)
            if any(found):
                column = rows.column(place)
                clean = [without_spans(t.decode("utf-8", "replace"), s) if s else v for t, s, v in zip(texts, found, column.to_pylist(), strict=True)]
                rows = rows.set_column(place, rows.schema.field(place), pa.array(clean, column.type))
            yield rows

    return docs.mapInArrow(run, docs.schema)
