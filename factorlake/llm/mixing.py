"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words, which is cut
into blocks of equal length and starts anew at its end if the mix takes more
than the source has. The schedule is a row of slots: slot i stands at the
fractional part of i times the golden ratio, the cumulative weights say whose
turn that is, and the slots of a source are ranked, so its n-th slot takes its
n-th block. Every stretch of the mix thus has nearly the weights of the whole.

Weights hold for words: a source gets its share of all words, but never more
than `cap` times its own size; what is left over goes to the others by weight.

Nulls and ties: documents without a source are a source of their own, the last
one; null texts have no words, and documents without words are in no block.
Rows with equal ids are documents of their own. The shuffle follows a hash of
the document id, so a rerun gives the same mix.

Sources are named collections: their totals, one row each, are worked out on
the driver. Everything that has a row for each document, block or slot is
partitioned by source and stretch, so a source that holds most rows is spread.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.storage import stored
from factorlake.llm.text import slices, words

BLOCK_WORDS = 1024

#: Slots and documents that are ranked in one go.
STRETCH = 1 << 15

#: The golden ratio's fractional part in 32 bits.
GOLDEN = 2654435769

#: Bits of a document's place within one round of its source.
PLACE_BITS = 48


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = [np.diff(words(data, offsets)[2]) for _, _, data, offsets in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return count(text)


def target_sizes(sizes: Sequence[int], weights: Sequence[float], cap: float = 3.0) -> list[float]:
    """Shares of all words by weight; what exceeds `cap` times a source's size
    is shared out again among the others until none exceeds it."""
    limits = [float(cap * size) for size in sizes]
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        whole = sum(weights[i] for i in open_)
        full = {i for i in open_ if rest * weights[i] / whole > limits[i]} if whole else set()
        if not full:
            for i in open_:
                targets[i] = rest * weights[i] / whole if whole else 0.0
            break
        for i in sorted(full):
            targets[i] = limits[i]
            rest -= limits[i]
        open_ -= full
    return targets


def schedule(spark, blocks: Sequence[int]) -> DataFrame:
    """(slot, number, block): each source, by its number, gets its blocks
    0, 1, ... in ascending slots, `blocks[number]` of them in all."""
    total, ends = sum(blocks), np.cumsum(np.asarray(blocks, dtype=np.int64))

    @F.arrow_udf("long")
    def whose(slots: pa.Array) -> pa.Array:
        points = (slots.to_numpy().astype(np.uint64) * np.uint64(GOLDEN) & np.uint64(0xFFFFFFFF)) / 2.0**32
        return pa.array(np.searchsorted(ends, (points * total).astype(np.int64), side="right").clip(0, len(ends) - 1))

    slots = spark.range(total).select(F.col("id").alias("slot"), whose("id").alias("number"), F.floor(F.col("id") / STRETCH).alias("stretch"))
    counts = slots.groupBy("number", "stretch").agg(F.count("*").alias("count"))
    before = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "slot-counts")
    ranks = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1
    wanted = spark.createDataFrame([(number, int(count)) for number, count in enumerate(blocks)], "number long, blocks long")
    dealt = (slots.withColumn("rank", ranks).join(counts, ["number", "stretch"])
             .select("slot", "number", (F.col("rank") + F.col("before")).alias("block"))
             .join(F.broadcast(wanted), "number").where("block < blocks"))
    # Points miss a source's share by a few slots at most; those follow at the end.
    given = counts.groupBy("number").agg(F.sum("count").alias("given"))
    missing = (wanted.join(given, "number", "left").fillna(0, ["given"]).where("given < blocks")
               .select("number", F.explode(F.sequence("given", F.col("blocks") - 1)).alias("block")))
    return (dealt.select("slot", "number", "block")
            .unionByName(missing.withColumn("slot", total + F.col("block") * len(blocks) + F.col("number"))))


def shuffle_key(id_: Column, seed: int) -> Column:
    """Where a document stands in its source's shuffled stream: 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_), 1)


class Mix:
    """A mix of documents: `documents` has a row for each with its size, its
    source's size and target and the place of its words; `pieces` has what the
    slots take of them."""

    def __init__(self, docs: DataFrame, weights: Sequence[float] = (1, 2, 3), cap: float = 3.0, block: int = BLOCK_WORDS,
                 id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 7):
        spark = docs.sparkSession
        sized = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                                   word_count(F.col(text_column)).alias("size"),
                                   shuffle_key(F.col(id_column), seed).alias("key")), "document-sizes")
        found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
        found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
        sizes = [row["size"] for row in found]
        #: Names of the sources; a source's number is its position.
        self.sources = [row["source"] for row in found]
        targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(found))], cap)
        taken = [min(round(target), math.floor(cap * size)) for target, size in zip(targets, sizes, strict=True)]
        sources = spark.createDataFrame(
            [(number, row["source"], size, target, take) for number, (row, size, target, take) in enumerate(zip(found, sizes, targets, taken, strict=True))],
            "number long, source string, source_size long, target double, take long")

        bits = max(0, math.ceil(math.log2(max(1, sum(row["documents"] for row in found) / STRETCH))))
        stretch = F.shiftright("key", 63 - bits)
        rows = (sized.withColumn("stretch", stretch).join(F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))))
        before = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        sums = (rows.groupBy("number", "stretch").agg(F.sum("size").alias("sum"))
                .select("number", "stretch", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before")))
        within = Window.partitionBy("number", "stretch").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("end", F.sum("size").over(within)).join(sums, ["number", "stretch"])
        self.documents = stored(rows.select("doc_id", "number", "size", "source_size", "target", "take",
                                            (F.col("before") + F.col("end") - F.col("size")).alias("start")), "document-places")

        rounds = F.sequence(F.lit(0).cast("long"), F.floor((F.col("take") - 1 - F.col("start")) / F.col("source_size")))
        pieces = (self.documents.where("size > 0 and start < take").withColumn("round", F.explode(rounds))
                  .withColumn("begin", F.col("start") + F.col("round") * F.col("source_size"))
                  .withColumn("end", F.least(F.col("begin") + F.col("size"), "take"))
                  .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block))))
                  .withColumn("from", F.greatest("begin", F.col("block") * block))
                  .select("doc_id", "number", "start", "round", "block", (F.col("from") - F.col("begin")).alias("first_word"),
                          (F.least("end", (F.col("block") + 1) * block) - F.col("from")).alias("words")))
        blocks = [-(-take // block) for take in taken]
        #: Number of slots; the few that `schedule` adds at the end count on from here.
        self.slots = sum(blocks)
        #: (slot, doc_id, first_word, words, ...): in this slot the mix takes so many words of the document, from that word on.
        self.pieces = pieces.join(schedule(spark, blocks), ["number", "block"]) if self.slots else pieces.withColumn("slot", F.lit(0).cast("long"))

    def taken(self) -> DataFrame:
        """Each document with `taken`, the number of its words in the mix."""
        sums = self.pieces.groupBy("number", "start").agg(F.sum("words").alias("taken"))
        return (self.documents.withColumn("place", F.when(F.col("size") > 0, F.col("start")))
                .join(sums.withColumnRenamed("start", "place"), ["number", "place"], "left")
                .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def _dealer(cuts: dict[int, tuple[np.ndarray, np.ndarray]]):
    """A function of a source's number and a place in its stream: the part of
    the mix that the place falls into. `cuts` has for each source the places
    where it enters a part, ascending, and those parts."""

    @F.arrow_udf("int")
    def part(numbers: pa.Array, places: pa.Array) -> pa.Array:
        number, place = numbers.to_numpy(), places.to_numpy()
        out = np.zeros(len(number), np.int32)
        for one in np.unique(number):
            mine = number == one
            starts, parts = cuts[one]
            out[mine] = parts[np.maximum(np.searchsorted(starts, place[mine], side="right") - 1, 0)]
        return pa.array(out)

    return part


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", seed: int = 7, **options) -> DataFrame:
    """Whole documents in the order of the mix, with the columns of `docs`: a
    document stands wherever a slot takes its first word, so up to `cap` times.
    Rows of a source that share an id stand together.

    Texts are shuffled once, straight to their part of the mix. A source's
    documents enter the mix in the order of their keys, so the key at which each
    source enters each part (one row for each of these on Spark's driver) tells
    a document's part before its slot is known; the slots are joined there."""
    spark = docs.sparkSession
    mix = Mix(docs, id_column=id_column, source_column=source_column, seed=seed, **options)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def place(id_: Column) -> Column:
        return F.shiftright(shuffle_key(id_, seed), 63 - PLACE_BITS)

    firsts = mix.pieces.where("first_word = 0").groupBy("number", "doc_id", "round").agg(F.min("slot").alias("slot"))
    firsts = stored(firsts.withColumn("place", place(F.col("doc_id")) + F.shiftleft("round", PLACE_BITS)), "mix-order")
    # Slots hold equally many words, so equal ranges of them are equal parts.
    part = F.least(F.floor(F.col("slot") * parts / max(1, mix.slots)), F.lit(parts - 1)).cast("int")
    entries = firsts.groupBy("number", part.alias("part")).agg(F.min("place").alias("first"), F.max("place").alias("last")).toPandas()
    cuts, names = {}, []
    for number, entered in entries.sort_values(["first", "part"]).groupby("number"):
        cuts[number] = entered["first"].to_numpy(), entered["part"].to_numpy()
        names.append((mix.sources[number], int(number), int(entered["last"].max())))
    part_of = _dealer(cuts)

    sources = spark.createDataFrame(names, "__source string, __number long, __last long")
    texts = (docs.join(F.broadcast(sources), F.col(source_column).eqNullSafe(F.col("__source")))
             .withColumn("__place", place(F.col(id_column)))
             .withColumn("__rounds", F.shiftright(F.col("__last") - F.col("__place"), PLACE_BITS)).where("__rounds >= 0")
             .withColumn("__round", F.explode(F.sequence(F.lit(0).cast("long"), "__rounds")))
             .withColumn("__part", part_of(F.col("__number"), F.col("__place") + F.shiftleft("__round", PLACE_BITS))))
    slots = firsts.select(part_of(F.col("number"), F.col("place")).alias("__slot_part"), F.col("number").alias("__slot_number"),
                          F.col("doc_id").alias("__slot_id"), F.col("round").alias("__slot_round"), F.col("slot").alias("__slot"))
    same = ((F.col("__part") == F.col("__slot_part")) & (F.col("__number") == F.col("__slot_number"))
            & (F.col("__round") == F.col("__slot_round")) & F.col(id_column).eqNullSafe(F.col("__slot_id")))
    mixed = (texts.repartitionById(parts, F.col("__part"))
             .join(slots.repartitionById(parts, F.col("__slot_part")).hint("shuffle_hash"), same).sortWithinPartitions("__slot"))
    return mixed.select(*[F.col(f"`{name}`") for name in docs.columns])
