"""Homomorphic document fingerprints: sums of wide vectors hashed from paragraphs.

A text is the multiset of its lines. Each line hashes to a wide vector and the fingerprint is their
sum modulo powers of two, so that the order of lines does not matter and a line can be added to or
taken out of a fingerprint without the rest of the text. The vector has two parts:

- eight uniform lanes modulo 2^32, which tell different texts apart;
- 64 counting lanes modulo 2^32: how many word pairs of the line have bit i set in their hash.
  Centred, they are sums of random signs, and the cosine of two such vectors estimates how much of
  their word pairs two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_LANES = 8
PACKED = 32  # longs that hold two counting lanes each
LOW_HALF = 0xFFFFFFFF
BOTH_HALVES = 0x0000000100000001


def fingerprint(df: DataFrame, text: str, keys: list[str], keep: list[str]) -> DataFrame:
    """One row per ``keys`` with the columns ``keep``, and ``lines``, ``pairs`` and ``counts``.

    ``lines`` holds the uniform lanes, ``counts`` the packed counting lanes and ``pairs`` the
    number of word pairs. ``keys`` must identify a row; NULL text counts as empty. All rows of a
    key stay in their partition when the input is already partitioned by one of the keys.
    """
    others, half = [*keys, *keep], F.lit(LOW_HALF)
    line = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("_line")
    seeded = [F.xxhash64(F.lit(seed), F.col("_line")).alias(f"_s{seed}") for seed in range(LINE_LANES // 2)]
    # Line marks at both ends pair with the first and the last word, so no pair spans two lines.
    words = F.split(F.concat(F.lit("\n "), F.col("_line"), F.lit(" \n")), " ").alias("_words")
    hashed = df.select(*others, line).select(*others, *seeded, words)
    first, second = (F.slice("_words", start, F.size("_words") - 1) for start in (1, 2))
    pairs = hashed.select(
        *others, *[f"_s{i}" for i in range(LINE_LANES // 2)], F.posexplode(F.arrays_zip(first.alias("a"), second.alias("b")))
    ).withColumn("_h", F.xxhash64("col.a", "col.b"))
    lanes = [
        F.sum(F.when(F.col("pos") == 0, F.shiftrightunsigned(f"_s{i // 2}", 32 * (i % 2)).bitwiseAND(half)).otherwise(0))
        for i in range(LINE_LANES)
    ]
    counts = [F.sum(F.shiftrightunsigned("_h", i).bitwiseAND(F.lit(BOTH_HALVES))) for i in range(PACKED)]
    # Kept columns are grouped by, not aggregated: strings in the aggregate would force a sort.
    summed = pairs.groupBy(*others).agg(
        F.count("*").alias("pairs"),
        *[lane.alias(f"_l{i}") for i, lane in enumerate(lanes)],
        *[count.alias(f"_c{i}") for i, count in enumerate(counts)],
    )
    return summed.select(
        *others,
        F.array(*[F.col(f"_l{i}").bitwiseAND(half) for i in range(LINE_LANES)]).alias("lines"),
        "pairs",
        F.array(*[F.col(f"_c{i}") for i in range(PACKED)]).alias("counts"),
    )


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint struct (``lines``, ``pairs``, ``counts``) of two texts' lines together.

    With ``sign`` -1, the lines of ``b`` are taken out of ``a``.
    """
    half = F.lit(LOW_HALF)

    def packed(x: Column, y: Column) -> Column:
        low = (x.bitwiseAND(half) + sign * y.bitwiseAND(half)).bitwiseAND(half)
        high = (F.shiftrightunsigned(x, 32) + sign * F.shiftrightunsigned(y, 32)).bitwiseAND(half)
        return F.shiftleft(high, 32).bitwiseOR(low)

    return F.struct(
        F.zip_with(a["lines"], b["lines"], lambda x, y: (x + sign * y).bitwiseAND(half)).alias("lines"),
        (a["pairs"] + sign * b["pairs"]).alias("pairs"),
        F.zip_with(a["counts"], b["counts"], packed).alias("counts"),
    )


def as_text(lines: Column, counts: Column) -> Column:
    """All lanes in hexadecimal: eight digits for each uniform lane, then each counting lane."""
    return F.concat(
        F.array_join(F.transform(lines, lambda x: F.lpad(F.hex(x), 8, "0")), ""),
        F.array_join(F.transform(counts, lambda x: F.lpad(F.hex(x), 16, "0")), ""),
    )


def centred(counts: Column, pairs: Column) -> Column:
    """The 64 counting lanes as sums of signs."""
    low = F.transform(counts, lambda c: (2 * c.bitwiseAND(F.lit(LOW_HALF)) - pairs).cast("double"))
    high = F.transform(counts, lambda c: (2 * F.shiftrightunsigned(c, 32) - pairs).cast("double"))
    return F.concat(low, high)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two centred vectors within 0 and 1; 1 when they are equal."""
    norms = F.sqrt(_dot(a, a) * _dot(b, b))
    cosine = F.when(norms > 0, _dot(a, b) / norms).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), cosine)))


def compare_versions(df: DataFrame, key: str, text: str, version: str, keep: list[str]) -> DataFrame:
    """Fingerprint two versions of each text, and tell how alike these and the next text are.

    ``df`` is laid out by ``with_next_lower``, which says what the next row of a ``key`` is; its
    columns ``text`` and ``version`` hold the two versions. The result has one row per ``key`` with
    the columns ``keep``, ``fingerprint``, ``version_fingerprint``, ``near_version`` and
    ``near_next``. NULL text counts as empty; two empty texts are alike (1.0).
    """
    place = ["_bucket", "_ghost", key]
    versions = F.array(
        F.struct(F.lit(0).alias("kind"), F.col(text).alias("body")),
        F.struct(F.lit(1).alias("kind"), F.col(version).alias("body")),
    )
    each = df.select(*place, *keep, F.explode(versions).alias("_v")).select(
        *place, *keep, F.col("_v.kind").alias("_kind"), F.col("_v.body").alias("_body")
    )
    printed = fingerprint(each, "_body", [*place, "_kind"], keep)
    lanes = F.struct(as_text(F.col("lines"), F.col("counts")).alias("p"), centred(F.col("counts"), F.col("pairs")).alias("v"))
    whole = printed.select(*place, *keep, "_kind", lanes.alias("_f")).groupBy(*place, *keep).agg(
        F.max(F.when(F.col("_kind") == 0, F.col("_f"))).alias("_own"),
        F.max(F.when(F.col("_kind") == 1, F.col("_f"))).alias("_changed"),
    )
    down = Window.partitionBy("_bucket").orderBy("_ghost", F.col(key).desc())
    compared = whole.withColumn("_following", F.lead("_own").over(down)).filter("NOT _ghost")
    return compared.select(
        key,
        *keep,
        F.col("_own.p").alias("fingerprint"),
        F.col("_changed.p").alias("version_fingerprint"),
        likeness(F.col("_own.v"), F.col("_changed.v")).alias("near_version"),
        likeness(F.col("_own.v"), F.col("_following.v")).alias("near_next"),
    )
