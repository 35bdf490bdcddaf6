"""Order-independent fingerprints of texts, built with Spark's own functions only.

A text's fingerprint is a homomorphic multiset hash: every paragraph (a stretch
up to a line break or the end of a sentence) is hashed into a wide vector, and
the vectors are added up lane by lane, each lane modulo a power of two. Texts
with the same paragraphs in any order have equal fingerprints, and paragraphs
can be added to or taken from a fingerprint without the text.

Lanes, in order:

    1         number of paragraphs, modulo 2^40
    4         sums of 32 bits of two hashes of every paragraph; these tell texts apart
    8 x 32    each paragraph in one lane of 32: their number (32 bits) and, above
              it, a sum of 16 bits. The first two groups hold all paragraphs, dealt
              in two ways, the others a sixteenth of those before. The share of
              unequal lanes tells how many distinct paragraphs differ, the numbers
              how often they are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_END = r"\n+|(?<=[.!?]) +"
LANES = 32
#: Each group holds one in 2^n paragraphs; the last still tells the longest texts apart.
THIN = (0, 0, 4, 8, 12, 16, 20, 24)
WHOLE = THIN.count(0)
BITS = [40] + [32] * 4 + [48] * (len(THIN) * LANES)
#: Below this share of equal lanes a group says little; the next, thinner one is asked.
LEAST_EQUAL = 0.2


def _sum(values: Column, bits: int, take) -> Column:
    mask = F.lit((1 << bits) - 1)
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: (total + take(v)).bitwiseAND(mask))


def fingerprint(text: Column) -> Column:
    """The vector (array<bigint>) of a whole text; all lanes of a null or empty text are 0."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    low = F.lit((1 << 32) - 1)
    hashed = F.transform(parts, lambda p: F.struct(F.xxhash64(F.lit(1), p).alias("a"), F.xxhash64(F.lit(2), p).alias("b")))

    def lanes(h: Column) -> Column:
        sums = [F.size(h).cast("long")]
        for name in "ab":
            sums.append(_sum(h, 32, lambda v, name=name: v[name].bitwiseAND(low)))
            sums.append(_sum(h, 32, lambda v, name=name: F.shiftrightunsigned(v[name], 32)))
        none = F.array_repeat(F.lit(0).cast("long"), LANES)
        groups = [_once(_spots(h, i), lambda s: F.when(F.size(s) == 0, none).otherwise(F.transform(
            F.sequence(F.lit(0), F.lit(LANES - 1)), lambda j: _sum(
                F.filter(s, lambda v: v["lane"] == j), 48, lambda v: v["n"])))) for i in range(len(THIN))]
        return F.concat(F.array(*sums), *groups)

    return _once(hashed, lanes)


def _spots(hashed: Column, group: int) -> Column:
    """For each paragraph of a group its lane and what it adds there."""
    thin = F.lit((1 << THIN[group]) - 1)
    return F.transform(F.filter(hashed, lambda v: v["a"].bitwiseAND(thin) == 0), lambda v: F.struct(
        F.shiftrightunsigned(v["a"], 48 if group else 40).bitwiseAND(LANES - 1).alias("lane"),
        (F.shiftleft(F.shiftrightunsigned(v["b"], 24).bitwiseAND(0xFFFF), 32) + 1).alias("n")))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out a single time for each row."""
    return F.transform(F.array(value), use)[0]


def combine(a: Column, b: Column, remove: bool = False) -> Column:
    """The fingerprint of both texts' paragraphs together, or of those of ``a`` without those of ``b``."""
    size = F.array(*[F.lit(1 << bits) for bits in BITS])
    changed = F.zip_with(a, b, lambda x, y: x - y if remove else x + y)
    return F.zip_with(changed, size, lambda x, n: F.pmod(x, n))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common paragraphs of two fingerprints: 1 if equal, near 0 if they share few.

    With d distinct paragraphs on one side only, about exp(-d / 32) of a
    group's lanes stay equal. Turned around, this gives d, which counts as
    often as the least repeated of them. Lanes' numbers of paragraphs add up to
    at least their differences, which holds for single lines with many repeats.
    The likeness is 1 - (differing paragraphs) / (all paragraphs of both). Two
    texts without paragraphs are alike.
    """
    number = (1 << 32) - 1

    def group(i: int) -> Column:
        lanes = [F.slice(v, 6 + i * LANES, LANES) for v in (a, b)]
        same = F.size(F.filter(F.zip_with(*lanes, lambda x, y: x == y), lambda v: v)) / LANES
        more = F.zip_with(*lanes, lambda x, y: F.abs(x.bitwiseAND(F.lit(number)) - y.bitwiseAND(F.lit(number))))
        return _once(more, lambda m: F.struct(
            same.alias("same"), F.aggregate(m, F.lit(0).cast("long"), lambda total, v: total + v).alias("least"),
            F.coalesce(F.array_min(F.filter(m, lambda v: v > 0)), F.lit(1)).alias("repeats")))

    def apart(groups: Column) -> Column:
        distinct = [-F.log(F.greatest(groups[i]["same"], F.lit(0.5 / LANES))) * LANES * (1 << thin)
                    for i, thin in enumerate(THIN)]
        # A group with few equal lanes may understate, so the thinner one after it can only raise its number.
        found = [F.greatest(*distinct[max(0, i - 1):i + 1], F.lit(0.0)) * groups[i]["repeats"] for i in range(len(THIN))]
        chosen = found[-1]
        for i in reversed(range(len(THIN) - 1)):
            chosen = F.when(groups[i]["same"] >= LEAST_EQUAL, found[i]).otherwise(chosen)
        return F.greatest(chosen, *[groups[i]["least"] for i in range(WHOLE)])

    differing = _once(F.array(*[group(i) for i in range(len(THIN))]), apart)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - differing / F.greatest(a[0] + b[0], F.lit(1))))


def as_text(vector: Column) -> Column:
    """The vector as one string of hexadecimal digits, lanes in order and of fixed widths."""
    wide = F.transform(F.slice(vector, 1, 5), lambda v: F.lpad(F.lower(F.hex(v)), 10, "0"))
    rest = F.transform(F.slice(vector, 6, len(THIN) * LANES), lambda v: F.lpad(F.lower(F.hex(v)), 12, "0"))
    return F.concat(F.array_join(wide, ""), F.array_join(rest, ""))
