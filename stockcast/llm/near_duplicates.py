"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles.  For each of many hash functions
the smallest value over the set is taken; two documents agree in one of them
with a chance equal to their similarity.  Documents that agree in all minima of
one band become candidates, which misses a pair at the threshold less than once
in a hundred million.

Only the two lowest bits of each minimum are kept and packed.  Counting equal
bit pairs, corrected for those equal by accident, estimates a pair's
similarity; the pairs that may reach the threshold are confirmed on the full
sets.

No group is ever spelled out as pairs.  Documents with equal sets are one node.
Within a band's bucket every node is tied to one of them only, which gives
clusters outside of which no link can exist; each cluster reports a tree of
confirmed links.

A cluster too large for one search is first split again: sets that share most of
their union also share one of their rarest shingles, so pages that have only a
template in common part ways.  What stays together is searched in blocks of
bounded size.  The blocks alone connect nearly all of a group of copies; only the
documents left over are then held against the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.batches import Words, _mix, text_slices
from stockcast.llm.graph import connected
from stockcast.llm.stored import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, ROWS = 48, 5
HASHES = BANDS * ROWS
#: Candidates whose estimate is this far below the threshold are not confirmed: over six standard errors.
MARGIN = 0.2
#: A cluster is searched in blocks of at most so many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2000, 4_000_000
#: Shingles are counted in so many slots to tell rare from common ones; those that share a slot count as equally common.
COUNT_SLOTS = 1 << 20

_SEEDS = _mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FACTORS, _FLIPS = (_SEEDS[:HASHES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (_SEEDS[HASHES:] >> np.uint64(32)).astype(np.uint32)
_EVEN_BITS = np.uint64(0x5555555555555555)


def shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """The distinct shingles (sorted 64-bit hashes) of every text."""
    shingles, bounds = Words(texts, lower=True).shingles(length)
    return [np.unique(shingles[lo:hi]) for lo, hi in zip(bounds, bounds[1:], strict=False)]


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    with np.errstate(over="ignore"):
        return np.array([_mix(shingles).sum(dtype=np.uint64), _mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]).tobytes()


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima per set; none of the sets may be empty."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.column_stack([np.minimum.reduceat((values ^ flip) * factor, starts) for factor, flip in zip(_FACTORS, _FLIPS, strict=True)])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band: the band's number and all its minima."""
    key = np.broadcast_to(_mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(signature), BANDS))
    for i in range(ROWS):
        key = _mix(key + signature[:, i::ROWS].astype(np.uint64))
    return key.astype(np.int64)


def pack_bits(signature: np.ndarray) -> np.ndarray:
    """The two lowest bits of every minimum, 32 to a 64-bit word."""
    low = np.zeros((len(signature), -(-HASHES // 32), 32), np.uint64)
    low.reshape(len(signature), -1)[:, :HASHES] = signature & 3
    return (low << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(-1, dtype=np.uint64)


def estimate(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity to each of the others, without the quarter of unequal minima
    whose two bits are equal by accident."""
    unequal = bits ^ others
    equal = 1 - np.bitwise_count((unequal | (unequal >> np.uint64(1))) & _EVEN_BITS).sum(-1) / HASHES
    return (equal - 0.25) / 0.75


def link_tree(sets: list[np.ndarray], bits: np.ndarray, min_percent: int) -> list[tuple[int, int]]:
    """Links between the sets' positions that connect just what links connect:
    from each set, what it links to among those not reached yet."""
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ids = np.split(ids, np.cumsum([len(s) for s in sets])[:-1])
    sizes, marked = np.array([len(s) for s in sets]), np.zeros(max(map(np.max, ids)) + 1, bool)
    left, tree = np.arange(len(sets)), []
    while len(left):
        seed, left = int(left[0]), left[1:]
        queue = [seed]
        while queue and len(left):
            one = queue.pop()
            near = estimate(bits[one], bits[left]) >= min_percent / 100 - MARGIN
            near &= 100 * np.minimum(sizes[left], sizes[one]) >= min_percent * np.maximum(sizes[left], sizes[one])
            at = np.flatnonzero(near)
            if not len(at):
                continue
            marked[ids[one]] = True
            shared = np.array([np.count_nonzero(marked[ids[i]]) for i in left[at]])
            marked[ids[one]] = False
            linked = at[100 * shared >= min_percent * (sizes[one] + sizes[left[at]] - shared)]
            found = left[linked].tolist()
            tree += [(seed, i) for i in found]
            queue += found
            left = np.delete(left, linked)
    return tree


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """Per row: size and key of its set, band keys and packed bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sets = shingle_sets(texts, length)
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            keys, bands, bits = [None] * len(sets), [None] * len(sets), [None] * len(sets)
            if len(some):
                signature = minima([sets[i] for i in some])
                for i, band, bit in zip(some.tolist(), band_keys(signature), pack_bits(signature), strict=True):
                    keys[i], bands[i], bits[i] = set_key(sets[i]), band, bit.tobytes()
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(sizes), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "key", "bands", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(run, f"doc_id {kind}, text_hash long, n_shingles long, key binary, bands array<long>, bits binary")


def _clusters(nodes: DataFrame) -> DataFrame:
    """``key``, ``cluster``, ``blocks`` of the nodes that share a bucket."""
    buckets = nodes.select("key", F.explode("bands").alias("band"))
    head = F.min(F.struct(F.xxhash64("key", "band").alias("order"), "key")).over(Window.partitionBy("band"))["key"]
    ties = buckets.withColumn("head", head).where("key != head").select("key", "head")
    found = connected(ties, "key", "head").select(F.col("node").alias("key"), F.col("root").alias("cluster"))
    found = stored(found.join(nodes.select("key", "n_shingles"), "key"), "clusters")
    sizes = found.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return found.join(sizes, "cluster").select("key", "cluster", "blocks")


def _with_sets(docs: DataFrame, members: DataFrame, length: int) -> DataFrame:
    """``key``, ``cluster``, ``bits`` and ``shingles`` of the members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sets = shingle_sets(texts, length)
            own = [i for i, key in enumerate(rows.column("key").to_pylist()) if set_key(sets[i]) == key]
            yield pa.RecordBatch.from_arrays([rows.column(c).take(pa.array(own, pa.int64())) for c in ("key", "cluster", "bits")]
                                             + [pa.array([sets[i].tobytes() for i in own], pa.binary())], ["key", "cluster", "bits", "shingles"])

    texts = docs.join(members, docs["doc_id"].eqNullSafe(members["first_id"])).select("key", "cluster", "bits", "text")
    return texts.mapInArrow(run, "key binary, cluster binary, bits binary, shingles binary")


def _search(placed: DataFrame, min_percent: int) -> DataFrame:
    """``key``, ``other``: confirmed links that connect the sets of each
    ``cluster``, ``low`` and ``high``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, {}

        def links() -> pa.RecordBatch:
            keys = list(held)
            tree = link_tree([np.frombuffer(s, np.uint64) for _, s in held.values()],
                             np.array([np.frombuffer(b, np.uint64) for b, _ in held.values()]), min_percent) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([keys[i] for i, _ in tree], pa.binary()), pa.array([keys[i] for _, i in tree], pa.binary())],
                                              ["key", "other"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("cluster", "low", "high", "key", "bits", "shingles")), strict=True):
                if row[:3] != group:
                    if held:
                        yield links()
                    group, held = row[:3], {}
                held[row[3]] = row[4:]
        if held:
            yield links()

    return (placed.select("cluster", "low", "high", "key", "bits", "shingles").repartition("cluster", "low", "high")
            .sortWithinPartitions("cluster", "low", "high", "key").mapInArrow(run, "key binary, other binary"))


def _rarest(sets: DataFrame, min_percent: int) -> DataFrame:
    """``key``, ``n_shingles`` and, as ``bands``, the rarest shingles of each
    set: so many that two linked sets have one of them in common."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for shingles in batch.column("shingles"):
                np.add.at(total, np.frombuffer(shingles.as_py(), np.uint64) % np.uint64(COUNT_SLOTS), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    slots = sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(COUNT_SLOTS, np.int64)
    common[slots["slot"]] = slots["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(s.as_py(), np.uint64) for s in batch.column("shingles")]
            rare = [s[np.lexsort((s, common[s % np.uint64(COUNT_SLOTS)]))][:len(s) + 1 + -min_percent * len(s) // 100].view(np.int64) for s in held]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([len(s) for s in held], pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                                             ["key", "n_shingles", "bands"])

    return sets.select("key", "shingles").mapInArrow(run, "key binary, n_shingles long, bands array<long>")


def _across_blocks(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Where the sets of clusters with several blocks still have to meet, given
    the links found so far.  In each cluster the largest connected group needs no
    more search within itself; all others meet it and each other."""
    roots = connected(links, "key", "other").withColumnRenamed("node", "key")
    groups = stored(sets.select("key", "cluster", "blocks").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")), "groups")
    largest = groups.groupBy("cluster", "root").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("total"))
    left_over = F.ceil(F.col("blocks") * (F.col("total") - F.col("main.n")) / F.col("total")).cast("int")
    groups = groups.join(largest, "cluster").select("key", (F.col("root") == F.col("main.root")).alias("in_main"), left_over.alias("others"))
    groups = groups.where("others > 0")
    place = F.xxhash64("key")
    own, other = F.pmod(place, F.col("blocks")).cast("int"), F.col("blocks") + F.pmod(place, F.col("others")).cast("int")

    def meet(first: int | Column, count: str, own: Column) -> Column:
        blocks = F.filter(F.sequence(F.lit(first), F.lit(first) + F.col(count) - 1), lambda b: b != own)
        return F.transform(blocks, lambda b: F.struct(F.least(b, own).alias("low"), F.greatest(b, own).alias("high")))

    places = F.when(F.col("in_main"), meet(F.col("blocks"), "others", own)).otherwise(
        F.concat(meet(0, "blocks", other), meet(F.col("blocks"), "others", other)))
    return sets.join(groups, "key").withColumn("place", F.explode(places)).select("cluster", "place.*", "key", "bits", "shingles")


def _confirmed(docs: DataFrame, nodes: DataFrame, length: int, min_percent: int) -> DataFrame:
    """``key``, ``other``: confirmed links that connect what links connect."""
    members = stored(_clusters(nodes).join(nodes.select("key", "first_id", "bits"), "key"), "members")
    whole = F.lit(0).alias("low"), F.lit(0).alias("high")
    links = _search(_with_sets(docs, members.where("blocks = 1"), length).select("*", *whole), min_percent)
    if members.where("blocks > 1").isEmpty():
        return links
    sets = stored(_with_sets(docs, members.where("blocks > 1"), length), "sets")
    sets = stored(sets.drop("cluster").join(_clusters(_rarest(sets, min_percent)), "key"), "sets")
    # Two ways to deal a cluster out to its blocks: groups that fall apart in one are joined by the other.
    deals = F.array(*(F.struct(F.lit(-deal).alias("low"), F.pmod(F.xxhash64("key", F.lit(deal)), F.col("blocks")).cast("int").alias("high")) for deal in (1, 2)))
    deals = F.when(F.col("blocks") > 1, deals).otherwise(F.array(F.struct(*whole)))
    found = stored(_search(sets.withColumn("deal", F.explode(deals)).select("*", "deal.*"), min_percent), "found")
    return links.unionByName(found).unionByName(_search(_across_blocks(sets.where("blocks > 1"), found), min_percent))


def find_near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles`` (size of
    its set), ``component_id``, the smallest id that links lead to, its own
    included, and ``kept``, true for the row that has it.

    Two documents are linked if their sets share ``min_percent`` of their
    union; upper and lower case of A-Z are the same.  A text with fewer words
    than a shingle is one shingle; NULL and wordless texts have none and are
    linked with nothing.  NULL ids come last; among equal ids the smallest text
    hash is kept, and fully repeated rows get equal results.  Other columns are
    not read.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(_signatures(docs, length), "signatures")
    rows = rows.withColumn("place", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    nodes = stored(rows.where("n_shingles > 0").groupBy("key").agg(
        F.min("place").alias("place"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"),
        F.any_value("bits").alias("bits")).withColumn("first_id", F.col("place.doc_id")), "nodes")
    links = connected(_confirmed(docs, nodes, length, min_percent), "key", "other").withColumnRenamed("node", "key")
    named = nodes.select("key", "place").join(links, "key", "left").withColumn("root", F.coalesce("root", "key"))
    firsts = named.groupBy("root").agg(F.min("place").alias("first"))
    named = named.join(firsts, "root").select("key", "first")
    first = F.coalesce("first", "place")
    wordless = rows.where("key IS NULL").withColumn("first", F.col("place"))
    return rows.join(named, "key").unionByName(wordless).select(
        "doc_id", "text_hash", "n_shingles", first["doc_id"].alias("component_id"), (first == F.col("place")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs``, one of each group of near-duplicates, with all
    their columns.  Rows that repeat both id and text count once."""
    kept = find_near_duplicates(docs, length, min_percent).where("kept").select(F.col("doc_id").alias("kept_id"), "text_hash").distinct()
    text_hash = F.xxhash64(docs["text"])
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text_hash == kept["text_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
