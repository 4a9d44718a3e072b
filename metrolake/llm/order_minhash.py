"""Document fingerprints that follow the edit distance: Order MinHash.

Plain MinHash only sees which k-mers a text has.  Here every k-mer carries its
occurrence number, so repeats count, and the minimal ones are hashed in the
order in which they stand in the text, so moved passages count as well.

A text's units are runs of up to eight letters or digits and single other
marks; a k-mer is three units.  One hash function serves all places of the
signature: its leading bits deal the k-mers into buckets, and the smallest of a
bucket form the tuple.  A bucket with too few takes the next ones from the
following buckets, so that short texts keep their order too.

All steps are DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNIT = r"[\p{L}\p{N}]{1,8}|[^\p{L}\p{N}\s]"
#: A long holds a hash of 39 bits above a position of 24 bits.
POSITION_BITS, HASH_BITS = 24, 39
BUCKET_BITS = 6
TUPLE = 2


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _hash(*parts: Column) -> Column:
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def _packed(hashed: Column, position: Column) -> Column:
    return F.shiftleft(hashed, POSITION_BITS).bitwiseOR(position.cast("long"))


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def _runs(values: Column, shift: int) -> Column:
    """Where the sorted values begin a run with new leading bits."""
    return F.filter(F.sequence(F.lit(0), F.size(values) - 1), lambda i: (i == 0) | (
        F.shiftright(F.get(values, i), shift) != F.shiftright(F.get(values, i - 1), shift)))


def signature(text: Column) -> Column:
    """Up to 64 numbers, one for each bucket that has k-mers; empty for texts without units.

    Equal texts have equal signatures.
    """
    def numbered(kmers: Column) -> Column:
        """Sorted k-mers again by hash, now with their occurrence numbers in it."""
        return _with(_runs(kmers, POSITION_BITS), lambda runs: F.flatten(F.transform(runs, lambda start, i: F.transform(
            F.slice(kmers, start + 1, F.coalesce(F.get(runs, i + 1), F.size(kmers)) - start),
            lambda kmer, occurrence: _packed(_hash(F.shiftright(kmer, POSITION_BITS), occurrence), _position(kmer))))))

    def tuples(kmers: Column) -> Column:
        shift = POSITION_BITS + HASH_BITS - BUCKET_BITS
        bucket = lambda start: F.shiftright(F.get(kmers, start), shift)
        # Swapping hash and position sorts the smallest by their place in the text.
        ordered = lambda start: F.sort_array(F.transform(
            F.array(*[F.get(kmers, (start + i) % F.size(kmers)) for i in range(TUPLE)]),
            lambda x: F.shiftleft(_position(x), HASH_BITS).bitwiseOR(F.shiftright(x, POSITION_BITS))))
        return F.transform(_runs(kmers, shift), lambda start: F.shiftleft(bucket(start), 26).bitwiseOR(
            F.xxhash64(F.transform(ordered(start), lambda x: x.bitwiseAND(F.lit((1 << HASH_BITS) - 1))))
            .bitwiseAND(F.lit((1 << 26) - 1))))

    units = F.transform(F.regexp_extract_all(text, F.lit(UNIT), F.lit(0)), lambda unit: F.xxhash64(unit))
    kmers = lambda u: F.transform(u, lambda unit, i: _packed(_hash(unit, F.get(u, i + 1), F.get(u, i + 2)), i))
    whole = _with(F.sort_array(_with(units, kmers)), lambda k: _with(F.sort_array(numbered(k)), tuples))
    return F.when(text.rlike(UNIT), whole).otherwise(F.array().cast("array<bigint>"))


def as_text(signed: Column) -> Column:
    """A signature as hexadecimal text, eight digits a bucket."""
    return F.lower(F.array_join(F.transform(signed, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal places in two signatures, 0 to 1; two empty ones are alike."""
    longer = F.greatest(F.size(a), F.size(b))
    return F.when(longer == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / longer)


def falling_range(rows: DataFrame, order: str, count: int) -> Column:
    """The number of the range that a row's ``order`` lies in, from 0 for the largest.

    The limits are quantiles, so the ranges hold about equally many rows however
    the values lie.  Equal values share a range; nulls have the last one.
    """
    shares = [i / count for i in range(count)]
    limits = rows.agg(F.percentile_approx(order, shares, max(10_000, 4 * count))).first()[0] or [0]
    # Whole blocks of limits are passed first, so a row looks at few of them.
    block = math.isqrt(len(limits)) + 1
    reached = lambda some: F.size(F.filter(some, lambda limit: limit <= F.col(order)))
    passed = reached(F.lit(limits[block - 1::block])) if len(limits) >= block else F.lit(0)
    below = block * passed + reached(F.slice(F.lit(limits), block * passed + 1, F.lit(block)))
    return F.when(F.col(order).isNull(), len(limits) + 1).otherwise(len(limits) - below)


def with_next_row(rows: DataFrame, order: str, columns: list[str], buckets: int) -> DataFrame:
    """Adds ``next_<column>``: the values of the row with the next smaller ``order``.

    The smallest is followed by the largest, a single row by itself.  Rows are
    dealt into ranges of the order, each with a copy of the row that follows its
    last one, so that no task sees more than its range.  Null orders come last;
    ties follow a hash of the columns.
    """
    ranged = rows.withColumn("_bucket", falling_range(rows, order, buckets))
    # One row a range: its first order, and the range before it (the last one for the first).
    heads = ranged.groupBy(F.col("_bucket").alias("_of")).agg(F.max(order).alias("_head"))
    ordered = Window.orderBy("_of")
    last = F.max("_of").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("_of", "_head", F.coalesce(F.lag("_of").over(ordered), last).alias("_guest"))
    first = (F.col("_bucket") == F.col("_of")) & F.col(order).eqNullSafe(F.col("_head"))
    dealt = ranged.join(F.broadcast(heads), first, "left")
    copies = F.explode(F.when(F.col("_guest").isNull(), F.array(F.struct(F.col("_bucket").alias("at"), F.lit(False).alias("guest"))))
                       .otherwise(F.array(F.struct(F.col("_bucket").alias("at"), F.lit(False).alias("guest")),
                                          F.struct(F.col("_guest").alias("at"), F.lit(True).alias("guest")))))
    dealt = dealt.withColumn("_copy", copies).select(*rows.columns, "_copy.at", "_copy.guest")
    following = Window.partitionBy("at").orderBy("guest", F.col(order).desc_nulls_last(), F.xxhash64(*columns))
    return (dealt.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
            .where(~F.col("guest")).drop("at", "guest"))


def fingerprints_beside_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", buckets: int | None = None) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each.

    The edit replaces a text's last half by the beginning of the next document's
    text, in falling order of ``doc_id``.  Returns ``doc_id``, ``text``,
    ``edited``, their signatures and ``next_signature``.  Null texts count as
    empty ones.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    paired = with_next_row(rows.withColumn("signature", signature(F.col("text"))), "doc_id", ["text", "signature"], buckets)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return (paired.withColumn("edited", edited).drop("next_text")
            .withColumn("edited_signature", signature(F.col("edited"))))
