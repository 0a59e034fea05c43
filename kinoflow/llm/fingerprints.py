"""Text fingerprints by one-permutation MinHash, whose likeness estimates how much two texts share.

Every run of five words is hashed once, and the leading bits of its hash deal it to
one of ``BINS`` bins, which keeps its smallest hash.  An empty bin takes the value of
a filled one, tried in an order of its own that is the same for all texts
(optimal densification, Shrivastava 2017).  A fingerprint packs the last ``BITS`` bits
of every bin's value, hashed once more, as hexadecimal digits.  Different values agree in those
bits by chance once in 2^``BITS`` times, and the likeness corrects for it.  It estimates
the Jaccard similarity of the runs, with a standard error of about 0.02.

A text of fewer than five words is one run.  A text without words, or a null
one, has the empty fingerprint, which is like itself (1) and nothing else (0).
Equal texts have equal fingerprints.  Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoflow.llm.text import words

WIDTH = 5
BINS = 512
BITS = 4
# Bins packed into one long.
PACKED = 64 // BITS


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(text: str | Column, width: int = WIDTH) -> Column:
    """Hashes of all runs of ``width`` words, odd numbers; none for a text without words."""
    def runs(hashed: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashed) - width, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashed, i + j) for j in range(width))).bitwiseOR(F.lit(1)))
        return F.when(F.size(hashed) > 0, hashes).otherwise(F.array().cast("array<long>"))

    return _let(F.transform(words(text), lambda w: F.xxhash64(w)), runs)


def bin_minima(hashes: Column) -> Column:
    """The smallest hash of each bin in order, 0 where it has none."""
    # an even number marks the start of every bin; sorted, a bin's minimum follows its mark
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                        lambda b: F.shiftleft(b.cast("long"), 65 - BINS.bit_length()))
    return _let(F.sort_array(F.concat(hashes, marks)), lambda ranked: F.array_compact(F.transform(
        ranked, lambda h, i: F.when(h % 2 == 0, _odd_or_zero(F.get(ranked, i + 1))))))


def _odd_or_zero(h: Column) -> Column:
    return F.when(h % 2 != 0, h).otherwise(F.lit(0).cast("long"))


def densify(bins: Column) -> Column:
    """Fill empty bins from those filled at first, of which there must be one."""
    def tried(b: Column, t: Column) -> Column:
        # an odd step through a power of two reaches every bin
        mixed = F.xxhash64(b)
        return F.pmod(mixed + (2 * F.shiftrightunsigned(mixed, 40) + 1) * t, F.lit(BINS)).cast("int")

    def fill(first: Column) -> Column:
        def more(filled: Column, start: Column) -> Column:
            # twice as many tries each time, so that hardly any is made in vain
            tries = F.sequence(start, 2 * start - 1)
            return F.when(F.array_contains(filled, F.lit(0)), F.transform(filled, lambda h, b: F.when(h != 0, h).otherwise(
                F.aggregate(tries, F.lit(0).cast("long"), lambda found, t: F.when(found != 0, found).otherwise(
                    F.get(first, tried(b, t))))))).otherwise(filled)

        return F.aggregate(F.array(*(F.lit(2 ** i) for i in range(BINS.bit_length()))), first, more)

    return _let(bins, fill)


def fingerprint(text: str | Column) -> Column:
    """``BINS`` * ``BITS`` bits as hexadecimal digits; empty for a text without words."""
    def low_bits(bins: Column) -> Column:
        # hashed with the bin's number, so that two values used for many bins agree by chance in few of them
        return F.transform(bins, lambda h, b: F.xxhash64(h, b).bitwiseAND(F.lit(2 ** BITS - 1)))

    def pack(bits: Column) -> Column:
        longs = F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(PACKED)), lambda start: F.aggregate(
            F.slice(bits, start, PACKED), F.lit(0).cast("long"),
            lambda packed, b: F.shiftleft(packed, BITS).bitwiseOR(b)))
        return F.lower(F.array_join(F.transform(longs, lambda x: F.lpad(F.hex(x), 16, "0")), ""))

    return _let(shingle_hashes(text), lambda hashes: F.when(F.size(hashes) == 0, "").otherwise(
        _let(low_bits(densify(bin_minima(hashes))), pack)))


def likeness(one: str, other: str) -> Column:
    """Estimated similarity (0 to 1) of the texts of two fingerprints; null if either is null."""
    one, other = F.col(one), F.col(other)
    pairs = F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: (a == b).cast("int"))
    equal = F.aggregate(pairs, F.lit(0), lambda total, same: total + same) / F.lit(BINS)
    chance = 2.0 ** -BITS
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(
        F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))


def fingerprint_texts(df: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of every text in column ``out``."""
    return df.withColumn(out, fingerprint(text))
