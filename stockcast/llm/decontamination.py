"""Benchmark decontamination: find benchmark passages in documents.

A benchmark item is a set of windows of consecutive words; a document is
contaminated if it contains one whole.  This is a set join with full
containment, so it is enough to look for one necessary word of each window,
its prefix in an order of words from rare to frequent.  Documents are joined to
the windows by that word; its position must leave room for the window on both
sides, and the words there must equal the window's.

Everything is a DataFrame expression.  Windows are broadcast in blocks of
bounded size, one pass over the documents each, so a large benchmark costs
passes and not memory, and a frequent word in the documents is never a join key
that one task must gather.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.stored import stored

WINDOW_WORDS = 10
#: Windows broadcast at once (some 300 bytes each, without the items that hold them).
BLOCK_WINDOWS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that are neither letters nor digits end a word.
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case: runs of letters, digits and
    characters beyond ASCII.  NULL has none."""
    spaced = F.translate(text, UPPER + BETWEEN, LOWER + " " * len(BETWEEN))
    return F.coalesce(F.array_remove(F.split(spaced, " "), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``words`` and ``items`` (the item ids that hold it) of each distinct
    window.  An item of fewer words, but not none, is one window."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("words"))
            .groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("items")))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word by the count over all documents:
    ``token`` (the word's hash) and ``lead`` (words before it in the window)."""
    # Counting comes first, so a frequent word is one row when it is joined.
    counts = docs.select(F.explode(words_of(F.col("text"))).alias("word")).groupBy(F.xxhash64("word").alias("token")).count()
    placed = windows.select("words", F.posexplode("words").alias("lead", "word")).withColumn("token", F.xxhash64("word"))
    known = placed.select("token").distinct().join(counts, "token", "left")
    ranked = placed.join(known, "token").groupBy("words").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "lead")).alias("rarest"))
    return ranked.select("words", F.xxhash64("words").alias("window"), "rarest.token", "rarest.lead")


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: ``doc_id``, ``text_hash``, ``start``, ``end``, ``window``."""
    places = docs.select("doc_id", "text_hash", F.col("doc_words"), F.posexplode("doc_words").alias("at", "word"))
    start = F.col("at") - F.col("lead")
    fits = (start >= 0) & (start + F.size("words") <= F.size("doc_words"))
    return (places.withColumn("token", F.xxhash64("word")).join(F.broadcast(windows), "token")
            .where(fits & F.when(fits, F.slice("doc_words", start + 1, F.size("words")) == F.col("words")))
            .select("doc_id", "text_hash", start.alias("start"), (start + F.size("words")).alias("end"), "window"))


def _covered(spans: Column) -> Column:
    """Words covered by sorted (start, end) spans, overlaps once."""
    zero = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("covered"))
    return F.aggregate(spans, zero, lambda seen, s: F.struct(
        F.greatest(seen["reach"], s["end"]).alias("reach"),
        (seen["covered"] + F.greatest(s["end"] - F.greatest(seen["reach"], s["start"]), F.lit(0))).alias("covered")))["covered"]


def find_contamination(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``
    (words inside an occurrence of any window) and ``items`` (ids of the
    items with one, sorted; empty if none).

    NULL and wordless texts and items match nothing.  Equal rows get equal
    results; rows that share an id but not a text are told apart by the text.
    An item id held by several rows stands for all their texts; items without
    an id count as hits but are not listed.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    of_items = stored(item_windows(items, length), "windows")
    windows = stored(rarest_words(docs, of_items), "rare-words")
    blocks = math.ceil(windows.count() / BLOCK_WINDOWS)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("doc_words"))
    every = keyed.select("doc_id", "text_hash", F.size("doc_words").cast("long").alias("n_words"))
    none = F.array().cast(items.select(F.array("item_id")).schema[0].dataType)
    if not blocks:
        return every.withColumns({"n_hit": F.lit(0).cast("long"), "items": none})
    found = reduce(DataFrame.unionByName, [
        _occurrences(keyed, windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == b)) for b in range(blocks)])
    hits = found.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"), F.collect_set("window").alias("windows"))
    # Item ids can be many for one window; they join only the documents that hold it.
    hits = hits.select(F.struct("doc_id", "text_hash").alias("hit"), _covered(F.col("spans")).alias("n_hit"), F.explode("windows").alias("window"))
    hits = (hits.join(of_items.select(F.xxhash64("words").alias("window"), "items"), "window").groupBy("hit").agg(
        F.first("n_hit").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select(F.col("hit.doc_id").alias("hit_id"), F.col("hit.text_hash").alias("hit_hash"), "n_hit", "items"))
    return (every.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, with all their columns."""
    found = find_contamination(docs, items, length).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
    same = docs["doc_id"].eqNullSafe(found["hit_id"]) & (F.xxhash64(docs["text"]) == found["hit_hash"])
    return docs.join(found, same, "left_anti")
