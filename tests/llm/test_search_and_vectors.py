"""Vector search, ranked search and vector codes against plain versions of themselves."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.llm import ranked_search, vector_codes, vector_search

VECTORS = "vec_id long, embedding array<float>, label int, code string, score string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    """Rows around a few centres, with copies, ties and rows that can't be used."""
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(12, 16))[rng.integers(0, 12, 700)] + 0.6 * rng.normal(size=(700, 16))).astype(np.float32)
    points[200:320] = points[200]
    rows = [(i, p.tolist(), None if i % 7 == 0 else i % 3, "clash", "clash") for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [NAN, *[1.0] * 15], [-INF, *[1.0] * 15]]
    return rows + [(1000 + i, v, 1, None, None) for i, v in enumerate(odd)]


def _finite(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def test_neighbours_found_equal_nearly_all_true_ones(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 200)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 30)
    frame = spark.createDataFrame(vectors + vectors[5:9], VECTORS)
    got = defaultdict(list)
    for r in vector_search.nearest_neighbours(frame, F.col("vec_id") % 10 == 0, k=8).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    usable = {i: np.array(v, float) for i, v, *_ in vectors if _finite(v) and any(v)}
    found = 0
    for i in (i for i in usable if i % 10 == 0):
        scores = {j: float((v * usable[i]).sum()) for j, v in usable.items() if j != i}
        assert len(got[i]) == 8 and all(scores[j] == s for j, s in got[i])
        assert got[i] == sorted(got[i], key=lambda x: (-x[1], x[0]))
        found += len({j for j, _ in got[i]} & set(sorted(scores, key=lambda j: (-scores[j], j))[:8]))
    assert set(got) == {i for i in usable if i % 10 == 0} and found >= 0.9 * 8 * len(got)


def test_small_vector_tables_return_all_candidates(spark, vectors):
    few = spark.createDataFrame([vectors[0], vectors[1], vectors[2], vectors[-1]], VECTORS)
    assert [r["vec_id"] for r in vector_search.nearest_neighbours(few, F.col("vec_id") == 0).collect()] in ([1, 2], [2, 1])
    assert vector_search.nearest_neighbours(few.limit(1), F.lit(True)).count() == 0
    assert vector_search.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def test_index_returns_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 256, (3000, 4)).astype(np.uint8)
    index = vector_search.MultiIndex(codes)
    for radius in (0, 1, 3, 4, 7, 11, 15, 32):
        expected = np.flatnonzero(np.unpackbits(codes ^ codes[5], axis=1).sum(1) <= radius)
        assert index.within(codes[5], radius).tolist() == expected.tolist()


def _plain_codes(rows, parts, entries, rounds):
    rows = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label, *_ in rows if _finite(v))
    size = len(rows[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for _, v, _ in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for c in cut:
                groups[nearest(c[p], book)[1]].append(c[p])
            books[p] = [[sum(x) // len(groups[j]) for x in zip(*groups[j], strict=True)] if j in groups else e for j, e in enumerate(book)]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = [sum(e for e, _ in f) for f in found]
    totals = Counter()
    for (*_, label), e in zip(rows, errors, strict=True):
        totals[label] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{j:02x}" for _, j in f), e, totals[label], digest) for (i, _, label), f, e in zip(rows, found, errors, strict=True)]


def test_vector_codes_equal_a_plain_version(spark, vectors):
    rows = [v for v in vectors if v[1] != []][150:] + [vectors[210]]
    frame = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = vector_codes.compress(frame, parts=4, entries=20, rounds=3).collect()
    assert sorted(map(tuple, got)) == sorted(_plain_codes(rows, 4, 20, 3))
    assert vector_codes.compress(frame.limit(0)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, score string"


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain_ranks(docs, items, k):
    words = [(i, _terms(t)) for i, t, *_ in docs]
    words = [(i, w, Counter(w)) for i, w in words if w]
    n_docs, n_terms = len(words), sum(len(w) for _, w, _ in words)
    holders = Counter(t for *_, c in words for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(_terms(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for i, w, c in words:
            m = 10 + 90 * len(w) * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if s > 0:
                scores.append((-s, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranked_documents_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TREE_POINTS", 900)
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", 40)
    monkeypatch.setattr(ranked_search, "SPLITS", 3)
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ärger", "ärger", "İx", "THE"]
    share = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 80), p=share / share.sum())) for _ in range(300)]
    texts += [texts[7]] * 40 + [None, "", " ,.\n", "the " * 30_000, "the-THE_the"]
    docs = [(i * 3 % 1009, t, "clash", "clash") for i, t in enumerate(texts)]
    items = [(i, " ".join(rng.choice(vocabulary, 12))) for i in range(15)] + [(3, "w50 w51"), (90, None), (91, ""), (92, "unknown"), (93, texts[7])]
    frame = spark.createDataFrame(docs, DOCS).repartition(3)
    got = ranked_search.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k=5).collect()
    assert sorted(map(tuple, got)) == sorted(_plain_ranks(docs, items, 5))


def test_ranked_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", None, None)], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
