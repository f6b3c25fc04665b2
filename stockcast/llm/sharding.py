"""Sharding by a k-d tree over document metadata.

Every document has a place in a few metadata dimensions and a weight in bytes.
The tree starts with all documents in one box and the number of shards wanted;
each box is split at the weighted median (or at the share that its number of
shards asks for) along the dimension in which it is widest, until every box is
one shard.  Documents in a shard are thus alike, and shards have nearly equal
bytes.

The medians come from one distributed summary: bytes per cell of a grid whose
size does not depend on the number of documents.  Within a dimension's value
cells are ordered by a hash of the text, so copies of a text stay together, also
if they differ in language; only a text whose copies fill a good part of a shard
is spread out.  All steps are
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.stored import stored

#: Cells per value of the dimensions.
HASH_CELLS = 1024
#: Copies of one text that together exceed this share of a shard are spread out, so that shards stay nearly equal.
HEAVY_SHARE = 1 / 8
#: Parts in which the rows of one shard are numbered.
NUMBERED_PARTS = 1024
#: Bytes that a document needs besides its text.
OVERHEAD = 8


def name_level(name: Column) -> Column:
    """A name's place in a dimension of 64 levels; NULL is level 0."""
    return F.coalesce(F.crc32(name.cast("binary")) % 63 + 1, F.lit(0)).cast("int")


def size_level(size: Column) -> Column:
    """A size's place on a logarithmic scale, four levels per doubling."""
    return F.floor(F.log2(size.cast("double") + 1) * 4).cast("int")


def split_cells(cells: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``shard`` for every cell (``dimensions``, ``cell``, ``weight``).

    A box's weighted median is found from its bytes per value and hash cell, of
    which there are a bounded number, and each round stores one cut per box.
    """
    tree = cells.withColumns({"first_shard": F.lit(0), "n_shards": F.lit(shards)})
    span = {d: cells.agg(F.max(d) - F.min(d)).first()[0] or 1 for d in dimensions}
    for _ in range(max(shards - 1, 0).bit_length()):
        width = F.array(*((F.max(d) - F.min(d)) / F.lit(float(span[d])) for d in dimensions))
        boxes = (tree.where("n_shards > 1").groupBy("first_shard", "n_shards").agg(width.alias("width"), F.sum("weight").alias("total"))
                 .select("first_shard", "n_shards", "total", F.array_position("width", F.array_max("width")).cast("int").alias("widest")))
        along = F.element_at(F.array(*dimensions), F.col("widest"))
        strips = (tree.join(boxes, ["first_shard", "n_shards"]).groupBy("first_shard", "n_shards", "total", "widest", along.alias("along"), "cell")
                  .agg(F.sum("weight").alias("weight")))
        left = F.floor(F.col("n_shards") / 2).cast("int")
        before = F.sum("weight").over(Window.partitionBy("first_shard").orderBy("along", "cell").rowsBetween(Window.unboundedPreceding, 0))
        goes_left = (before - F.col("weight") / 2) * F.col("n_shards") <= F.col("total") * left
        cuts = stored(strips.withColumn("goes_left", goes_left).groupBy("first_shard", "n_shards", "widest").agg(
            F.max(F.when(F.col("goes_left"), F.struct("along", "cell"))).alias("cut")), "cuts")
        # At most one cut per shard.
        tree = tree.join(F.broadcast(cuts), ["first_shard", "n_shards"], "left")
        below = F.coalesce(F.struct(along.alias("along"), F.col("cell")) <= F.col("cut"), F.lit(False))
        tree = tree.select(*dimensions, "cell", "weight",
                           F.when(below | (F.col("n_shards") == 1), F.col("first_shard")).otherwise(F.col("first_shard") + left).alias("first_shard"),
                           F.when(F.col("n_shards") == 1, 1).when(below, left).otherwise(F.col("n_shards") - left).alias("n_shards"))
    return tree.select(*dimensions, "cell", F.col("first_shard").alias("shard"))


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text and ``OVERHEAD``),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (the row's number in its
    shard, from 0 without gaps) for every row of ``docs``.

    Give the number of shards, or the bytes a shard should reach.  The
    dimensions are language and size.  A NULL text has no bytes and the
    checksum 0; a NULL language is a value of its own; repeated rows each get a
    slot.  With fewer documents than shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    base = stored(docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"), name_level(F.col("lang")).alias("lang_level")).withColumn("size_level", size_level(F.col("size"))), "sizes")
    total = base.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    # What copies need to know of each other: whether they are too heavy for one shard, and one language for all.
    copies = (base.groupBy("text_hash", "size").agg(F.sum("size").alias("held"), F.min("lang_level").alias("one_level"), F.max("lang_level").alias("other"))
              .select("text_hash", "size", "one_level", "other", (F.col("held") > total / shards * HEAVY_SHARE).alias("heavy"))
              .where("heavy OR one_level < other").drop("other"))
    base = base.join(copies, ["text_hash", "size"], "left").withColumns({
        "row_hash": F.xxhash64("doc_id", "text_hash"), "lang_level": F.coalesce("one_level", "lang_level")})
    base = base.withColumn("cell", F.pmod(F.when(F.col("heavy"), F.col("row_hash")).otherwise(F.xxhash64("text_hash")), F.lit(HASH_CELLS)).cast("int"))
    dimensions = ["lang_level", "size_level"]
    cells = stored(base.groupBy(*dimensions, "cell").agg(F.sum("size").alias("weight")), "cells")
    placed = stored(base.join(split_cells(cells, dimensions, shards), [*dimensions, "cell"])
                    .select("doc_id", "size", "text_crc32", "text_hash", "shard", F.pmod("row_hash", F.lit(NUMBERED_PARTS)).alias("part")), "placed")
    parts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_hash"))
    return (placed.withColumn("number", number).join(parts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot")))
