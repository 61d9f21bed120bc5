"""Fingerprints of texts that can be added, subtracted and compared.

A fingerprint is a wide vector: the sum, modulo powers of two, of the vectors
hashed from a text's paragraphs. The order of paragraphs therefore does not
matter, a paragraph is inserted or deleted by adding or subtracting its vector,
and equal texts have equal fingerprints. Part of a paragraph's vector sums up
the hashes of its words, each with the word before it, so that two vectors
point the same way as far as their texts share wording. The number of words is a
sum as well, so fingerprints can be compared without their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import shared_folder

#: Numbers in the part that tells texts apart; each is a sum modulo 2**62.
EXACT = 4
_MODULUS_BITS = (1 << 62) - 1
#: Numbers in the part that measures likeness; each holds two sums modulo 2**31.
SKETCH = 31
#: The number of words stands between the two parts.
_WORDS = EXACT
_LOW = (1 << 31) - 1
_PAIR = 1 | 1 << 31

_SPACE = r"[\x20\x09\x0B-\x0D]+"


def exact_sums(text: Column) -> Column:
    """The part of a text's fingerprint that is summed from hashes of whole paragraphs."""

    def total(seed: int) -> Column:
        hashes = F.transform(F.split(text, "\n"), lambda p: F.xxhash64(p, F.lit(seed)).bitwiseAND(F.lit(_MODULUS_BITS)))
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, x: (a + x).bitwiseAND(F.lit(_MODULUS_BITS)))

    return F.array(*[total(seed) for seed in range(EXACT)])


def add_fingerprints(texts: DataFrame, keys: list[str], text: str, *, output: str = "vector") -> DataFrame:
    """The fingerprint of each text; ``keys`` must tell the rows apart. A null text is an empty one."""
    parts = texts.select(*keys, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    # A paragraph's first word follows a line end, in any place of the text. The words are a column of their own, or the text would be split again for each of them.
    split = parts.select(*keys, exact_sums(F.col("_text")).alias("_exact"), F.split(F.concat(F.lit("\n "), F.replace("_text", F.lit("\n"), F.lit(" \n "))), _SPACE).alias("_words"))
    pairs = F.transform("_words", lambda word, k: F.when(~word.isin("", "\n"), F.xxhash64(word, F.get("_words", k - 1))))
    hashes = split.select(*keys, "_exact", pairs.alias("_hashes"))
    each = hashes.select(*keys, *[F.col("_exact")[k].alias(f"_e{k}") for k in range(EXACT)], F.explode_outer("_hashes").alias("_h"))
    exact = [f"_e{k}" for k in range(EXACT)]
    sums = [F.coalesce(F.sum(F.shiftrightunsigned("_h", k).bitwiseAND(F.lit(_PAIR))), F.lit(0)).alias(f"_s{k}") for k in range(SKETCH)]
    grouped = each.groupBy(*keys, *exact).agg(F.count("_h").alias("_n_words"), *sums)
    return grouped.select(*keys, F.array(*exact, "_n_words", *[f"_s{k}" for k in range(SKETCH)]).alias(output))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of two texts' paragraphs together, or with ``sign`` -1 of ``a`` without those of ``b``."""
    exact = F.zip_with(F.slice(a, 1, EXACT), F.slice(b, 1, EXACT), lambda x, y: (x + sign * y).bitwiseAND(F.lit(_MODULUS_BITS)))
    rest = F.zip_with(F.slice(a, EXACT + 1, SKETCH + 1), F.slice(b, EXACT + 1, SKETCH + 1), lambda x, y: x + sign * y)
    return F.concat(exact, rest)


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits a number."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def _centred(vector: Column) -> Column:
    """The likeness part as sums of +1 and -1 in place of counts of one bits."""
    words, sketch = F.get(vector, F.lit(_WORDS)), F.slice(vector, EXACT + 2, SKETCH)
    low = F.transform(sketch, lambda x: (2 * x.bitwiseAND(F.lit(_LOW)) - words).cast("double"))
    high = F.transform(sketch, lambda x: (2 * F.shiftright(x, 31) - words).cast("double"))
    return F.concat(low, high)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def likeness(a: Column, b: Column) -> Column:
    """About the share of wording that two texts have in common, from their fingerprints: 1 if these are equal."""
    x, y = _centred(a), _centred(b)
    size = F.sqrt(_dot(x, x) * _dot(y, y))
    near = F.when(size > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), _dot(x, y) / size))).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(near)


def next_in_order(ids: DataFrame, key: str, *, output: str = "next_key") -> DataFrame:
    """The next greater key after each distinct key, and the smallest after the greatest.

    Keys are sorted by range, so that no task sees more than its own range;
    ranges meet through one row each.
    """
    shared_folder(ids.sparkSession)
    ranged = ids.orderBy(key).withColumn("_range", F.shiftright(F.monotonically_increasing_id(), 33)).checkpoint()
    firsts = ranged.groupBy("_range").agg(F.min(key).alias("_first"))
    over = Window.orderBy("_range")  # one row per range
    smallest = F.min("_first").over(Window.partitionBy())
    after = firsts.select("_range", F.coalesce(F.lead("_first").over(over), smallest).alias("_after"))
    following = F.lead(key).over(Window.partitionBy("_range").orderBy(key))
    return ranged.withColumn(output, following).join(F.broadcast(after), "_range").withColumn(output, F.coalesce(output, "_after")).drop("_range", "_after")


def compare_with_edits(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document, an edited copy of it and the next document, and tell how alike they are.

    In the edited copy the last half of the characters gives way to as many (or
    all) from the start of the next document by id. Null texts are empty.
    Different texts that share an id, or have none, are documents of their own,
    in an order of their own; equal ones count once. A null id comes first.
    """
    lowest = F.lit(-(1 << 63)).cast("long")
    filled = F.coalesce(F.col(text), F.lit(""))
    key = F.struct(F.coalesce(F.col(doc_id).cast("long"), lowest).alias("id"), F.unhex(F.md5(filled)).alias("digest"))
    texts = documents.select(key.alias("_key"), filled.alias("_text")).groupBy("_key").agg(F.max("_text").alias("_text"))
    order = next_in_order(documents.select(key.alias("_key")).distinct(), "_key", output="_next").checkpoint()
    sized = texts.withColumn("_n", F.length("_text").cast("long"))
    halves = sized.select("_key", F.shiftright("_n", 1).alias("_half"))
    wanted = order.join(halves, "_key").select(F.col("_next").alias("_key"), F.col("_key").alias("_for"), "_half")
    heads = texts.join(wanted, "_key").select(F.col("_for").alias("_key"), F.expr("substring(_text, 1, int(_half))").alias("_head"))
    kept = F.expr("substring(_text, 1, int(_n - shiftright(_n, 1)))")
    both = sized.join(heads, "_key").withColumn("_edited", F.concat(kept, "_head"))
    own_text = F.struct(F.lit(False).alias("edited"), F.col("_text").alias("text"))
    edited_text = F.struct(F.lit(True).alias("edited"), F.col("_edited").alias("text"))
    versions = both.select("_key", "_n", F.sha2("_edited", 256).alias("_sha"), F.inline(F.array(own_text, edited_text)))
    vectors = add_fingerprints(versions, ["_key", "_n", "_sha", "edited"], "text").checkpoint()
    own = vectors.where(~F.col("edited")).drop("edited")
    edited = vectors.where("edited").select("_key", F.col("vector").alias("_ev"))
    following = own.select(F.col("_key").alias("_next"), F.col("vector").alias("_nv"))
    joined = own.join(edited, "_key").join(order, "_key").join(following, "_next")
    vector = F.col("vector")
    return joined.select(
        F.when(F.col("_key.id") != lowest, F.col("_key.id")).alias(doc_id),
        F.col("_n").alias("n_chars"),
        F.col("_sha").alias("edited_sha256"),
        as_text(vector).alias("fingerprint"),
        as_text(F.col("_ev")).alias("edited_fingerprint"),
        likeness(vector, F.col("_ev")).alias("near_edited"),
        likeness(vector, F.col("_nv")).alias("near_next"),
    )
