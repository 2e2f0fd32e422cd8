"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its words with their counts. For each of several
draws every word gets gamma-distributed values that depend on nothing but the
word and the draw; from these and its weight follow a level and a rank, and the
draw samples the word and level that rank first. Two texts draw the same sample
with a probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revline.session import stored

DRAWS = 128
#: Draws computed side by side; with more, the generated code is too long to be compiled well.
PASS = 8
#: The smallest a of n words is above SURE / n once in exp(SURE), or 500 million, draws.
SURE = 20.0
LAST_RANK = 120 << 24
ID_BLOCK = 1 << 16
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def _uniform(bits: Column, at: int, n: int) -> Column:
    """``n`` of the hash's bits as a number between 0 and 1, never either."""
    return (F.shiftrightunsigned(bits, at).bitwiseAND(F.lit((1 << n) - 1).cast("bigint")).cast("double") + 0.5) * (1 / (1 << n))


def _sample(word: Column, log_weight: Column, draw: Column, enough: Column) -> Column:
    """Rank and sample of one weighted word in one draw, as one number: the rank above, 32 bits of the sample below.

    r and c are Gamma(2, 1), b is uniform; the level is t = floor(ln w / r + b),
    and words rank by ln a = ln c - r (t - b + 1).

    Logarithms are slow, and only the smallest a of a text counts. Words whose a is above
    ``enough`` for sure get a rank behind all others instead: with x = exp(-r) and q = exp(-c), the
    a of a word of weight 1 is at least 2 (1 - q) / (1 + q) times x / (x + (1 - b) (1 - x)), and that of
    a word of weight w times x / w. ``enough`` comes multiplied by the weight.
    """
    bits = F.xxhash64(word, draw)
    x = _uniform(bits, 0, 13) * _uniform(bits, 13, 13)
    q = _uniform(bits, 26, 13) * _uniform(bits, 39, 13)
    b = _uniform(bits, 52, 12)
    r, c = -F.log(x), -F.log(q)
    level = F.floor(log_weight / r + b)
    rank = ((F.log(c) - r * (level - b + 1) + 100) * float(1 << 24)).cast("bigint")
    low = F.lit(0xFFFFFFFF).cast("bigint")
    far = (1 - q) * 2 * x > enough * (1 + q) * F.when(log_weight == 0, x + (1 - b) * (1 - x)).otherwise(1.0)
    behind = F.lit(LAST_RANK << 32).bitwiseOR(bits.bitwiseAND(low))
    return F.when(far, behind).otherwise(F.shiftleft(rank, 32).bitwiseOR(F.xxhash64(bits, level).bitwiseAND(low)))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", draws: int = DRAWS) -> DataFrame:
    """``keys`` and ``samples``, an array of ``draws`` numbers, for every text with a word.

    The share of equal samples estimates the similarity s of two texts with a
    standard error of sqrt(s (1 - s) / draws): at most 0.045 for 128 draws.
    ``keys`` must tell rows apart. If ``texts`` is already partitioned by some of
    them, nothing more is shuffled.
    """
    parts = texts.select(*keys, F.split(F.col(text), WHITE_SPACE).alias("_parts"))
    # at most the first and the last part are empty and no words
    enough = (SURE / F.greatest(F.size("_parts") - 2, F.lit(0.5))).alias("_enough")
    words = parts.select(*keys, enough, F.explode("_parts").alias("_word")).filter("_word <> ''")
    weighted = words.groupBy(*keys, "_enough", F.xxhash64("_word").alias("_word")).agg(
        F.log(F.count("*")).alias("_weight"), (F.col("_enough") * F.count("*")).alias("_near")
    )
    passes = weighted.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit((draws - 1) // PASS))))
    first = [F.min(_sample(F.col("_word"), F.col("_weight"), F.col("_pass") * PASS + i, F.col("_near"))).alias(f"_s{i}") for i in range(PASS)]
    low = [F.shiftright(F.shiftleft(f"_s{i}", 32), 32).cast("int") for i in range(PASS)]
    parts = passes.groupBy(*keys, "_pass").agg(*first).select(*keys, F.struct("_pass", F.array(*low).alias("samples")).alias("_part"))
    ordered = F.sort_array(F.collect_list("_part"))["samples"]
    return parts.groupBy(*keys).agg(F.slice(F.flatten(ordered), 1, draws).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of draws in which two fingerprints agree; texts without words are alike and unlike all others."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.size(a)
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(same)


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits a draw; empty for a text without words."""
    return F.coalesce(F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF).cast("bigint")))), 8, "0")), ""), F.lit(""))


def next_smaller(ids: DataFrame) -> DataFrame:
    """``doc_id, next_id`` for distinct ids: the next smaller one, and the largest after the smallest.

    Ids are ordered within blocks of neighbouring numbers; only one row a block
    is ordered across blocks.
    """
    blocked = ids.select("doc_id", F.floor(F.col("doc_id") / ID_BLOCK).alias("block"))
    ends = blocked.groupBy("block").agg(F.max("doc_id").alias("largest"))
    order = Window.orderBy("block")
    whole = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = ends.select("block", F.coalesce(F.lag("largest").over(order), F.last("largest").over(whole)).alias("before"))
    inside = blocked.withColumn("next_id", F.lag("doc_id").over(Window.partitionBy("block").orderBy("doc_id")))
    return inside.join(before, "block").select("doc_id", F.coalesce("next_id", "before").alias("next_id"))


def edited_likeness(docs: DataFrame, draws: int = DRAWS) -> DataFrame:
    """How fingerprints respond to edits, one row per document.

    The edited text is the document with its last half replaced by as much of the
    start of the next document, by falling ``doc_id``. Columns: ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    NULL texts count as empty. Of rows that share a ``doc_id`` the smallest text
    counts; rows without one have no place in the order and are left out.
    """
    given = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = given.groupBy("doc_id").agg(F.min("text").alias("text"))
    order = stored(next_smaller(given.select("doc_id").distinct()), "document_order")
    lengths = given.groupBy("doc_id").agg(F.min(F.length("text")).alias("n"))
    half = F.floor(F.col("n") / 2).cast("int")
    starts = texts.join(order.join(lengths, "doc_id").select(F.col("doc_id").alias("to"), F.col("next_id").alias("doc_id"), half.alias("half")), "doc_id")
    starts = starts.select(F.col("to").alias("doc_id"), F.col("text").substr(F.lit(1), F.col("half")).alias("start"), "half")
    kept = F.length("text") - F.col("half")
    both = texts.join(starts, "doc_id").select("doc_id", "text", F.concat(F.col("text").substr(F.lit(1), kept), "start").alias("edited"))
    facts = both.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    kinds = F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"))))
    found = fingerprints(both.select("doc_id", kinds.alias("one")).select("doc_id", "one.*"), ["doc_id", "is_edited"], draws=draws)
    own, changed = (F.first(F.when(F.col("is_edited") == e, F.col("samples")), ignorenulls=True) for e in (False, True))
    found = found.groupBy("doc_id").agg(own.alias("own"), changed.alias("changed"))
    found = stored(facts.join(found, "doc_id", "left"), "fingerprints")
    after = found.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return found.join(order, "doc_id").join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
