"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector, and the fingerprint is the sum of the
vectors, each element modulo a power of two. Paragraphs may come in any order,
and one can be added to or taken from a fingerprint without reading the others.

A vector has two parts. The digest part holds words of the paragraph's SHA-512,
modulo 2^60: equal sums mean equal paragraphs. The sketch part counts, for each
of 120 lanes, how many of the paragraph's sentences have that lane's hash bit
set, modulo 2^14. Sketches of texts that share sentences point the same way, so
their cosine estimates how much two texts have in common, give or take 0.1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_WORDS = 4
WORD_BITS, WORD_HEX = 60, 15
WORD_MASK = (1 << WORD_BITS) - 1
SEEDS = 2                       # sentence hashes, each feeding 60 lanes
LANE_BITS, LANES_PER_WORD = 15, 4
ONES = sum(1 << LANE_BITS * k for k in range(LANES_PER_WORD))               # one per lane
LANE_MASK = sum(((1 << 14) - 1) << LANE_BITS * k for k in range(LANES_PER_WORD))  # clears each lane's carry


def _total(values: Column, pick, mask: int) -> Column:
    """Sum of ``pick(value)`` over an array, elementwise modulo the mask."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: (total + pick(v)).bitwiseAND(F.lit(mask)))


def with_fingerprint(rows: DataFrame, text: str, output: str = "fingerprint") -> DataFrame:
    """Add ``output``, the fingerprint of a text column as an array of longs; null counts as empty.

    The elements are: the digest words, the number of sentences, the sketch
    words. Paragraphs are the lines that hold more than white space. All rows and
    other columns stay; an existing ``output`` column is replaced.
    """
    paragraphs = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda p: F.trim(p) != "")
    # Each step is a column of its own, so the sums below share it instead of hashing again.
    split = rows.withColumn("__paragraphs", paragraphs)
    sentences = F.flatten(F.transform("__paragraphs", lambda p: F.split(p, "[.!?]+\\s*")))
    hashed = split.withColumns({
        "__hashes": F.transform("__paragraphs", lambda p: F.sha2(p, 512)),
        "__sentences": F.filter(sentences, lambda s: s != ""),
    })
    seeded = lambda seed: lambda s: F.xxhash64(F.lit(seed), s)
    hashed = hashed.withColumns({f"__bits{seed}": F.transform("__sentences", seeded(seed)) for seed in range(SEEDS)})
    word = lambda k: lambda h: F.conv(F.substring(h, 1 + WORD_HEX * k, WORD_HEX), 16, 10).cast("long")
    lane = lambda k: lambda h: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(ONES))
    digest = [_total(F.col("__hashes"), word(k), WORD_MASK) for k in range(DIGEST_WORDS)]
    sketch = [_total(F.col(f"__bits{seed}"), lane(k), LANE_MASK) for seed in range(SEEDS) for k in range(LANE_BITS)]
    found = hashed.withColumn(output, F.array(*digest, F.size("__sentences").cast("long"), *sketch))
    return found.drop("__paragraphs", "__hashes", "__sentences", *[f"__bits{seed}" for seed in range(SEEDS)])


def combine(a: str, b: str, remove: bool = False) -> Column:
    """The fingerprint of two texts' paragraphs together, or of ``a`` without those of ``b``."""
    masks = F.array(*[F.lit(m) for m in [WORD_MASK] * (DIGEST_WORDS + 1) + [LANE_MASK] * SEEDS * LANE_BITS])
    guard = F.array(*[F.lit(m) for m in [WORD_MASK + 1] * (DIGEST_WORDS + 1) + [ONES << 14] * SEEDS * LANE_BITS])
    other = F.zip_with(guard, F.col(b), lambda g, x: g - x) if remove else F.col(b)
    return F.zip_with(F.zip_with(F.col(a), other, lambda x, y: x + y), masks, lambda x, m: x.bitwiseAND(m))


def as_hex(fingerprint: str) -> Column:
    """A fingerprint as text: 15 lowercase hex digits per element."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), WORD_HEX, "0")), ""))


def _lanes(fingerprint: Column) -> Column:
    """The sketch as 120 numbers around zero."""
    words = F.slice(fingerprint, DIGEST_WORDS + 2, SEEDS * LANE_BITS)
    split = F.flatten(F.transform(words, lambda w: F.array(*[F.shiftrightunsigned(w, LANE_BITS * k).bitwiseAND(F.lit((1 << 14) - 1)) for k in range(LANES_PER_WORD)])))
    # Counts are known modulo 2^14, so twice a count less the sentences is known modulo 2^15; the value nearest to zero is meant.
    half = 1 << 14
    return F.transform(split, lambda c: (F.pmod(2 * c - fingerprint[DIGEST_WORDS] + half, F.lit(2 * half)) - half).cast("double"))


def with_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column per entry of ``pairs``: how alike two fingerprint columns are, from 0 to 1.

    Equal fingerprints, those of empty texts too, are 1 alike; others have the
    cosine of their sketches, at least 0. A null fingerprint gives null.
    """
    columns = sorted({c for pair in pairs.values() for c in pair})
    lanes = rows.withColumns({f"__lanes_{c}": _lanes(F.col(c)) for c in columns})
    dot = lambda a, b: F.aggregate(F.zip_with(f"__lanes_{a}", f"__lanes_{b}", lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x)
    sized = lanes.withColumns({f"__size_{c}": F.sqrt(dot(c, c)) for c in columns})
    likeness = {}
    for name, (a, b) in pairs.items():
        cosine = dot(a, b) / F.nullif(F.col(f"__size_{a}") * F.col(f"__size_{b}"), F.lit(0.0))
        bounded = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(cosine, F.lit(0.0))))
        likeness[name] = F.when(F.col(a).isNull() | F.col(b).isNull(), None).when(F.col(a) == F.col(b), 1.0).otherwise(bounded)
    found = sized.withColumns(likeness)
    return found.drop(*[f"__{kind}_{c}" for kind in ("lanes", "size") for c in columns])
