"""Personal data: fixed forms, and spans found by a semi-Markov random field.

E-mail and IP addresses, card numbers and telephone numbers in their usual
forms are found by pattern and check digits.  Other spellings are found by a
semi-Markov conditional random field: it scores whole candidate spans by what
they look like (shape, number of digits, check digits, neighbours) and chooses
boundaries and types together, over all ways to cut a stretch of text into
spans of bounded length and single tokens outside.  It learns from the fixed
forms in a sample of the documents, from copies of them in other spellings, and
from ordinary numbers such as dates and amounts.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.batches import text_slices

KINDS = ("email", "ip", "card", "phone")
#: Documents looked at to learn the weights, and stretches of text learned from, at most.
TRAINING_DOCUMENTS, TRAINING_STRETCHES = 4000, 1500
TRAINING_CHARACTERS = 100
#: Longest span in tokens.
SPAN_TOKENS = 15

#: Fixed forms and ordinary texts that are learned from besides the documents': 9 stands for any digit, x for any letter.
FORMS = ("xxxx.9@xxxx.xxx", "xxxxx@xxx.xxxxxx.xx", "99.9.99.9", "199.99.9.99", "4999 9999 9999 9999", "5999999999999999", "+9 (999) 999-9999", "+99 99 9999999")
ORDINARY = ("9", "999", "99999", "99999999", "9999999999", "9999999999999", "9999999999999999", "9.99", "9.9.9", "99,999.99", "9,999,999,999.99",
            "9999-99-99", "99.99.9999", "09.09.9999", "99/99/9999", "09/09/9999", "9999-99-99 99:99:99", "9999-99-99x99:99:99", "99:99", "09:99", "9999-9999", "9999 9999", "999-9-99-999999-9",
            "9 999 999", "99 999 999 999", "99 99 99 99 99 99", "999 999 999 999", "9.9 9.9 99.9 9.99 9.9", "x9", "xx-9999", "xxx-9999-999999", "@xxxxx9", "@xxxx",
            "9x99xx9x999x9x9x99x9", "99999999-99x9-9x99-x999-999999x99999", "9999.99999", "9.9999999999", "9.99999999999999", "99.9999999999", "999.999.999,99", "99-999", "(9999)", "99 @ 9.99")
#: Copies of each of them, and other spellings of each fixed form.
COPIES, SPELLINGS = 16, 8
#: With so many digits, what no fixed form covers may be personal data all the same.
DOUBTFUL_DIGITS = 9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(rb"[0-9@]")
#: Neighbouring pieces of text that hold digits or an at sign.
_STRETCH = re.compile(r"[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9]*+[0-9]\S*+)*+")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def known_forms(text: str) -> list[Span]:
    """Spans of the fixed forms, by kind, then start."""
    spans = [(0, *m) for m in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return spans + [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def other_spelling(kind: int, span: str, rng: random.Random) -> str:
    """A fixed form as people also write it, which the patterns miss."""
    digits = _digits(span)
    if kind == 0:
        name, _, host = span.partition("@")
        return rng.choice([f"{name}@{host.split('.')[0]}", f"{name}[@]{host}"])
    if kind == 1:
        return rng.choice(["[.]", "(.)"]).join(span.split("."))
    if kind == 2:
        return rng.choice("./_").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    sign, area = rng.choice("  --./"), rng.choice((1, 2, 3, 3, 3, 4))
    number = digits[-9:] if area < 3 else digits[-10:].zfill(10)
    code, rest = number[:area], number[area:]
    country = "00" + str(rng.randrange(1, 999)) + rng.choice([" ", sign, ""]) if rng.random() < 0.4 else ""
    if not country and (area == 1 or rng.random() < 0.5):
        code = "0" + code[area > 2 and rng.randrange(2):]
    code = f"({code}) " if area > 1 and rng.random() < 0.4 else code + sign
    if area == 1 or rng.random() < 0.1:
        first = len(rest) % 2 * 3
        parts = [rest[:first]] * (first > 0) + re.findall("[0-9]{2}", rest[first:])
    else:
        parts = [rest] if rng.random() < 0.3 else [rest[:3], rest[3:]]
    return country + code + rng.choice([sign, sign, "-"]).join(parts)


def _made_up(form: str, rng: random.Random) -> str:
    return re.sub("[9x]", lambda m: rng.choice("123456789" if m[0] == "9" and not m.start() else "0123456789" if m[0] == "9" else ascii_lowercase), form)


def _apart(spans: list[Span]) -> list[Span]:
    """Spans in order of their start, without those that overlap an earlier one."""
    out: list[Span] = []
    for span in sorted(spans, key=lambda s: (s[1], -s[2])):
        if not out or span[1] >= out[-1][2]:
            out.append(span)
    return out


def examples(texts: list[str]) -> list[tuple[str, list[Span]]]:
    """Texts to learn from with all their personal data: the given ones, made-up
    ones, and copies with other spellings.  A given text is left out when what
    the fixed forms do not cover may be personal data too."""
    rng = random.Random(0)
    out = [(t, _apart(known_forms(t))) for t in (_made_up(f, rng) for f in (*FORMS, *ORDINARY) for _ in range(COPIES))]
    for text in texts:
        spans, rest = _apart(known_forms(text)), text
        for _, start, end in reversed(spans):
            rest = rest[:start] + rest[end:]
        if "@" not in rest and len(_digits(rest)) < DOUBTFUL_DIGITS:
            out.append((text, spans))
    for text, spans in [x for x in out if x[1]]:
        for _ in range(SPELLINGS):
            copy, done, places = "", 0, []
            for kind, start, end in spans:
                copy += text[done:start]
                spelling, done = other_spelling(kind, text[start:end], rng), end
                places.append((kind, len(copy), len(copy) + len(spelling)))
                copy += spelling
            out.append((copy + text[done:], places))
    rng.shuffle(out)
    return out


def looks(text: str, start: int, end: int) -> list[str]:
    """What a whole span looks like."""
    span = text[start:end]
    digits = _digits(span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", span))
    open_left = start > 0 and (text[start - 1].isalnum() or text[start - 1] in "+-.@_(")
    open_right = end < len(text) and (text[end].isalnum() or text[end] in "-@_)")
    groups = "-".join(str(len(g)) for g in re.findall(r"[0-9]+", span))
    found = ["any", f"groups {groups} {digits[:1] == '0'}", f"zeros {len(digits) - len(digits.lstrip('0'))}", f"shape {shape}", f"digits {min(len(digits), 20)}", f"signs {''.join(sorted(set(re.sub(r'[a9]', '', shape))))}", f"open {open_left}{open_right}"]
    if "@" in span:
        name, _, domain = span.partition("@")
        found.append(f"address {bool(name)} {'@' in domain} {'.' in domain} {' ' in span}")
    elif "a" not in shape:
        found.append(f"check {13 <= len(digits) <= 19 and luhn(digits)} {len(digits) > 12}")
        parts = span.split(".")
        if len(parts) == 4 and all(map(str.isdecimal, parts)):
            found.append(f"bytes {all(len(p) < 4 and int(p) < 256 for p in parts)}")
    return found


class SpanField:
    """The random field: a weight for every look and kind.  Tokens outside of
    spans score 0, so a cut's score is the sum of its spans' scores."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        self.weights = weights or {}

    def candidates(self, text: str, taken: Sequence[tuple[int, int]] = ()) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
        """Number of tokens; each span that overlaps no taken one as first token, end token, start, end and looks."""
        tokens, covered = [m.span() for m in _TOKEN.finditer(text)], bytearray(len(text))
        for a, b in taken:
            a, b = max(a, 0), min(b, len(text))
            covered[a:b] = b"\1" * (b - a)
        out = []
        for i, (start, _) in enumerate(tokens):
            if text[start].isspace():
                continue
            for j in range(i, min(i + SPAN_TOKENS, len(tokens))):
                end = tokens[j][1]
                if covered.find(1, tokens[j][0], end) >= 0:
                    break
                if text[end - 1].isalnum() and re.search(r"[0-9@]", text[start:end]):
                    out.append((i, j + 1, start, end, looks(text, start, end)))
        return len(tokens), out

    def scores(self, spans: list) -> np.ndarray:
        zero = np.zeros(len(KINDS))
        return np.array([sum((self.weights.get(x, zero) for x in s[4]), zero) for s in spans]).reshape(-1, len(KINDS))

    def best(self, text: str, taken: Sequence[tuple[int, int]] = ()) -> list[Span]:
        """The cut with the highest score of what is not taken."""
        n, spans = self.candidates(text, taken)
        if not spans:
            return []
        scores, ending = self.scores(spans), [[] for _ in range(n + 1)]
        for k, s in enumerate(spans):
            ending[s[1]].append(k)
        total, choice = [0.0] * (n + 1), [None] * (n + 1)
        for j in range(1, n + 1):
            total[j] = total[j - 1]
            for k in ending[j]:
                kind = int(scores[k].argmax())
                if (value := total[spans[k][0]] + scores[k][kind]) > total[j]:
                    total[j], choice[j] = value, (k, kind)
        found, j = [], n
        while j > 0:
            if choice[j]:
                k, kind = choice[j]
                found.append((kind, spans[k][2], spans[k][3]))
                j = spans[k][0]
            else:
                j -= 1
        return found[::-1]

    def learn(self, texts: list[str], epochs: int = 6, rate: float = 0.3) -> SpanField:
        """Raise the probability of the cuts that have exactly the personal data of the examples."""
        learned = [(*self.candidates(text), {(start, end): kind for kind, start, end in spans}) for text, spans in examples(texts)]
        for epoch in range(epochs):
            for n, spans, truth in learned:
                if not spans:
                    continue
                scores = self.scores(spans)
                wanted = np.zeros_like(scores)
                for k, s in enumerate(spans):
                    if (s[2], s[3]) in truth:
                        wanted[k, truth[(s[2], s[3])]] = 1
                step = rate / (1 + epoch) * (wanted - _chances(n, spans, scores))
                for k in np.flatnonzero(np.abs(step).max(1) > 1e-4):
                    for look in spans[k][4]:
                        self.weights[look] = self.weights.get(look, 0) + step[k]
        return self


def _chances(n: int, spans: list, scores: np.ndarray) -> np.ndarray:
    """Probability of every span and kind over all cuts (forward and backward sums)."""
    before, after = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    before[0] = after[n] = 0
    whole = np.logaddexp.reduce(scores, axis=1)
    ending, starting = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
    for k, s in enumerate(spans):
        ending[s[1]].append(k)
        starting[s[0]].append(k)
    for j in range(1, n + 1):
        parts = [before[j - 1], *(before[spans[k][0]] + whole[k] for k in ending[j])]
        top = max(parts)
        before[j] = top + math.log(sum(math.exp(p - top) for p in parts))
    for i in range(n - 1, -1, -1):
        parts = [after[i + 1], *(after[spans[k][1]] + whole[k] for k in starting[i])]
        top = max(parts)
        after[i] = top + math.log(sum(math.exp(p - top) for p in parts))
    return np.exp([before[s[0]] + after[s[1]] - before[n] + scores[k] for k, s in enumerate(spans)])


def learn_field(docs: DataFrame) -> SpanField:
    """A field learned from at most ``TRAINING_STRETCHES`` stretches (none longer
    than ``TRAINING_CHARACTERS``) of at most ``TRAINING_DOCUMENTS`` documents,
    chosen by hash, and from made-up ones."""
    chosen = docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).distinct()

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            found = {m[0] for t in texts if _TELLING.search(t) for m in _STRETCH.finditer(t.decode("utf-8", "replace")) if len(m[0]) <= TRAINING_CHARACTERS}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["stretch"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(stretches, "stretch string")
              .distinct().orderBy(F.xxhash64("stretch"), "stretch").limit(TRAINING_STRETCHES).collect())
    return SpanField().learn([r.stretch for r in sample])


def spans_of(text: bytes, field: SpanField) -> list[Span]:
    """All spans of one text, by kind, then start; found ones never touch a fixed form."""
    if not _TELLING.search(text):
        return []
    string = text.decode("utf-8", "replace")
    spans = known_forms(string)
    # Stretches and found spans are walked together, each once.
    waiting, reached = sorted(((s, e) for _, s, e in spans), reverse=True), []
    for stretch in _STRETCH.finditer(string):
        lo, hi = stretch.span()
        while waiting and waiting[-1][0] < hi:
            reached.append(waiting.pop())
        reached = [(s, e) for s, e in reached if lo < e]
        near = [(s - lo, e - lo) for s, e in reached]
        left, done = "", 0
        for start, end in near:
            left, done = left + stretch[0][done:max(start, done)], max(done, end)
        if re.search("[0-9@]", left + stretch[0][done:]):
            spans += [(k, lo + s, lo + e) for k, s, e in field.best(stretch[0], near)]
    return sorted(spans)


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text: kind, start and end in code
    points (end exclusive) and whether it has a fixed form (``known``), by
    kind as in ``KINDS``, then start.

    Fixed forms of different kinds may overlap.  NULL and empty texts have no
    spans; repeated rows give the same; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for rows, texts in text_slices(batches):
            found = []
            for text in texts:
                spans = spans_of(text, field)
                known = set(known_forms(text.decode("utf-8", "replace"))) if spans else ()
                found.append([{"kind": KINDS[s[0]], "start": s[1], "end": s[2], "known": s in known} for s in spans])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(kinds))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, known: boolean>>")
