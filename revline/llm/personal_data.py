"""Personal data in texts: known forms, and identifiers learned from their contexts.

Well-formed addresses and numbers are found by pattern. They are also the seeds
of a bootstrap: they and all words and runs of words that look like identifiers
are tied to the lexical patterns around and in them, patterns are trusted by how
many known identifiers they surround, tokens by the patterns they fit, and this
repeats; tokens that end up trusted are personal data in forms that no pattern
describes.
Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.session import stored

_LOCAL = "A-Za-z0-9._%+-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: A match starts where its run of characters does, or where the last match ended; so long runs are read once.
FORMS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LEARNED = "other"
_WORD = r"(?=[^\s0-9]*+[0-9])\S++"
#: What may be an identifier: a word with a digit, or a whole run of them, with words in capitals between, as in a grouped IBAN.
TOKEN = rf"(?<!\S){_WORD}"
TOKENS = rf"(?<!\S){_WORD}(?:\s++(?:\p{{Lu}}++\s++)?{_WORD})++"
ENDS = r"[.,;:!?)\]\"']+$"
STARTS = r"^[\s.,;:!?)\]\"']+"
ROUNDS = 3
#: A pattern counts once it fits this many known identifiers; a token is trusted from this confidence on.
LEAST_KNOWN = 5
TRUSTED = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def value(i: Column) -> Column:
        d = F.ascii(F.substring(backwards, i, F.lit(1))) - 48
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when(i % 2 == 0, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _matches(text: Column, form: str) -> Column:
    """Every match of ``form``: start and end in code points, value and the words on both sides."""
    found, gaps = F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1)
    none = F.array().cast(SPANS)
    spaced = lambda part: F.trim(F.translate(part, "\n\t\r([<\"'", " " * 8))
    other = lambda i: F.coalesce(F.get(found, i), F.lit(""))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"), step["before"].alias("before"), step["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def step(value: Column, i: Column) -> Column:
        before = F.substring_index(spaced(F.concat(other(i - 1), gaps[i])), " ", -1)
        after = F.substring_index(spaced(F.regexp_replace(F.concat(gaps[i + 1], other(i + 1)), STARTS, "")), " ", 1)
        return F.struct(value.alias("value"), gaps[i].alias("gap"), before.alias("before"), after.alias("after"))

    spans = F.aggregate(F.transform(found, step), F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(F.size(found) > 0, spans).otherwise(none)


def known_spans(text: Column, kind: str) -> Column:
    """Array of the spans of one of the ``FORMS`` that pass its checks, in order; none for NULL."""
    sign = {"email": "@", "phone": "+", "ip": "."}.get(kind)
    text = F.coalesce(text, F.lit(""))
    spans = F.filter(_matches(text, FORMS[kind]), lambda s: _holds(kind, s["value"]))
    return F.when(text.contains(sign), spans).otherwise(F.array().cast(SPANS)) if sign else spans


def _patterns(token: Column) -> Column:
    """Lexical patterns of a candidate: the words on both sides, its shape, and what leads up to ``=`` or ``:`` in it."""
    shape = token["value"]
    for kind, sign in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]", "9"), (r"\s+", " ")):
        shape = F.regexp_replace(shape, kind, sign)
    lead = F.regexp_extract(token["value"], "^([^=:]+[=:])", 1)
    marked = [("before ", F.lower(token["before"])), ("after ", F.lower(token["after"])), ("shape ", shape), ("before ", F.lower(lead))]
    return F.filter(F.array(*[F.when(c != "", F.concat(F.lit(m), c)) for m, c in marked]), lambda p: p.isNotNull())


def trusted_tokens(tokens: DataFrame) -> DataFrame:
    """``value`` of the tokens that the bootstrap trusts; ``tokens`` has ``value, known, patterns``.

    A pattern's confidence is the mean trust in the distinct tokens it fits, a
    token's that of its best pattern; known tokens stay at 1.
    """
    ties = tokens.select("value", "known", F.explode("patterns").alias("pattern"))
    ties = stored(ties.groupBy("value", "pattern").agg(F.max("known").alias("known")), "pattern_ties")
    trust = ties.select("value", "pattern", F.col("known").cast("double").alias("trust"))
    for _ in range(ROUNDS):
        patterns = trust.groupBy("pattern").agg(F.sum("trust").alias("sum"), F.count("*").alias("n"))
        patterns = patterns.filter(F.col("sum") >= LEAST_KNOWN).select("pattern", (F.col("sum") / F.col("n")).alias("confidence"))
        best = ties.join(patterns, "pattern", "left").groupBy("value").agg(
            F.greatest(F.max(F.col("known").cast("double")), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("trust")
        )
        best = stored(best, "token_trust")
        trust = ties.select("value", "pattern").join(best, "value")
    return best.filter(F.col("trust") >= TRUSTED).select("value")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash`` and one array of ``start, end`` spans per kind, for every row of ``docs``.

    Kinds are those of ``FORMS`` and ``other`` for learned identifiers, which never
    overlap a span of another kind. NULL and empty texts have no spans. Rows that
    agree in ``doc_id`` and text get the same spans. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"), *[known_spans(text, kind).alias(kind) for kind in FORMS])
    # a run of words ends at a known identifier, so that what stands beside one can be learned
    rest = F.transform(F.array(_without_known(F.col("text"), F.concat(*FORMS))), lambda t: F.concat(_matches(t, TOKEN), _matches(t, TOKENS)))
    found = found.select("doc_id", "text_hash", *FORMS, F.transform(F.flatten(rest), _without_ends).alias("tokens"))
    found = stored(found, "personal_data")
    known = F.concat(*FORMS)
    seeds = found.select(F.explode(known).alias("token"), F.lit(True).alias("known"))
    tokens = found.select("doc_id", "text_hash", known.alias("all_known"), F.explode("tokens").alias("token"))
    overlaps = F.exists("all_known", lambda s: (s["start"] < F.col("token.end")) & (s["end"] > F.col("token.start")))
    tokens = tokens.filter(~overlaps).select("doc_id", "text_hash", "token", F.col("token.value").alias("value"))
    ties = seeds.unionByName(tokens.select("token", F.lit(False).alias("known")))
    trusted = trusted_tokens(ties.select("token.value", "known", _patterns(F.col("token")).alias("patterns")))
    learned = tokens.join(trusted, "value").select("doc_id", "text_hash", "token.start", "token.end").distinct()
    learned = learned.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(LEARNED))
    learned = learned.withColumn(LEARNED, F.filter(LEARNED, lambda s: ~F.exists(LEARNED, lambda t: _holds_span(t, s))))
    learned = learned.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), LEARNED)
    places = [F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind) for kind in FORMS]
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.join(learned, same, "left").select("doc_id", "text_hash", *places, F.coalesce(LEARNED, none).alias(LEARNED))


def _without_known(text: Column, known: Column) -> Column:
    """``text`` with every character of its known spans replaced by an underscore."""

    def blank(done: Column, s: Column) -> Column:
        start = F.greatest(done["at"], s["start"])
        end = F.greatest(done["at"], s["end"])
        kept = text.substr(done["at"] + 1, start - done["at"])
        return F.struct(end.alias("at"), F.concat(done["out"], kept, F.repeat(F.lit("_"), end - start)).alias("out"))

    done = F.aggregate(F.sort_array(known), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), blank, lambda d: F.concat(d["out"], text.substr(d["at"] + 1, F.length(text))))
    return F.when(F.size(known) > 0, done).otherwise(text)


def _holds_span(outer: Column, inner: Column) -> Column:
    return (outer["start"] <= inner["start"]) & (outer["end"] >= inner["end"]) & (outer != inner)


def _without_ends(token: Column) -> Column:
    value = F.regexp_replace(token["value"], ENDS, "")
    return F.struct(
        token["start"].alias("start"), (token["start"] + F.length(value)).alias("end"), value.alias("value"),
        token["before"].alias("before"), token["after"].alias("after"),
    )


def _with_kinds(kinds: list[str]) -> Column:
    """One array of ``start, end, kind`` over the span columns of ``kinds``."""

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.flatten(F.array(*map(named, kinds)))


def listed(kinds: list[str]) -> Column:
    """The spans of ``kinds`` as text: ``kind:start:end`` joined by commas, kind by kind."""
    spans = _with_kinds(kinds)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    Where spans of several kinds overlap, the first gives the name and all of
    them go. ``n_chars``, if there is such a column, follows the new text; all
    rows and other columns are kept.
    """
    found, spans = find_personal_data(docs), _with_kinds([*FORMS, LEARNED])
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.sort_array(spans).alias("_spans"))
    found = found.filter(F.size("_spans") > 0).dropDuplicates(["_id", "_hash"])
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.col("row.text")
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left")

    def replace(done: Column, s: Column) -> Column:
        fresh = F.concat(done["out"], text.substr(done["at"] + 1, s["start"] - done["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out")
        )

    done = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace)
    masked = F.concat(done["out"], text.substr(done["at"] + 1, F.length(text)))
    joined = joined.withColumn("_text", F.when(F.col("_spans").isNull(), text).otherwise(masked))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("bigint")}
    return joined.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])
