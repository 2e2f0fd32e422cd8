"""Operators that look at one document or page at a time, against plain restatements."""

import hashlib
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revline.llm import html_text, packing, personal_data, quality_rules, weighted_samples
from revline.llm.bpe import ByteBpe, BpeColumns
from revline.llm.joins import split_by_match

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "a", "\u00a0 \x1c x", "one two three " * 40, "L1 a\nL1 a\n\n\nL1 a\nother", "é😀 " * 70, "x" * 5000, "A B C! " * 60]


def repeated(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)})


def test_measures_match_a_plain_count(prose):
    for text in [*ODD_TEXTS, prose(1, 300), prose(2, 30) * 3]:
        words, seen, again = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        got = dict(zip(quality_rules.MEASURES, quality_rules.measure(text)))
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got["n_dup_lines"] == again
        assert got["n_repeat_words"] == repeated(words)


def test_ledger_policies_and_ablation(table, prose):
    rows = [(1, prose(1, 200)), (2, "short"), (3, "same words here " * 50), (4, "odd### " * 100), (5, None), (5, None), (None, prose(2, 90))]
    docs = table(rows)
    ledger = quality_rules.rule_ledger(docs)
    assert ledger.count() == len(rows)
    kept = {r.doc_id for r in ledger.filter(quality_rules.passes(F.col("failed"), quality_rules.PROSE)).collect()}
    assert kept == {1, None}
    out = quality_rules.keep_good_documents(docs)
    assert out.columns == docs.columns and {r.doc_id for r in out.collect()} == {1, None}
    cost = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(ledger, quality_rules.BASE).collect()}
    assert cost == {"too_few_words": (3, 3), "repeated_words": (2, 2)}
    assert quality_rules.rule_ledger(docs.limit(0)).count() == 0


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><header><h1>Site</h1></header>
    <div id="menu"><ul><li><a href=x>Home</a></ul></div><div class="cookie-notice"><p>We, use, cookies, a lot.</p></div>
    <div class="content"><h2>Stone &amp; light</h2><p>First   part&nbsp;here, with <a href=y>a link</a>.<p>Second,<br>line.
    <ul><li>one<li>two</ul><div class="ad">Buy, buy!</div></div>
    <section id="comments"><p>Nice, very, nice, post, with, many, commas, indeed, yes</p></section><aside>side</aside>
    <form><p>Mail</p></form><footer>&copy;</footer></body></html>"""
    assert html_text.main_text(page) == "Stone & light\nFirst part here, with a link.\nSecond, line.\none\ntwo"


def test_long_articles_keep_what_short_ones_do():
    for n in (1, 40):
        body = "".join(f"<p>Paragraph {i}, with words, and commas, and more.</p>" for i in range(n))
        parts = f"<h1>Title</h1><p>Lead.</p><section>{body}</section><section><h2>End</h2><p>Short.</p></section>"
        want = ["Title", "Lead.", *(f"Paragraph {i}, with words, and commas, and more." for i in range(n)), "End", "Short."]
        links = "<div><a href=x>Some</a> <a href=y>links</a></div>"
        for page in (f"<article>{parts}</article>{links}", f"<main><div>{parts}</div></main>{links}"):
            assert html_text.main_text(page).split("\n") == want
    assert html_text.main_text(f"<div>{links}Bare text.{parts}</div>").split("\n") == ["Bare text.", *want]


def test_names_of_both_kinds_are_judged_by_the_text():
    body = "".join(f"<p>Paragraph {i}, with words, and commas, and more.</p>" for i in range(9))
    want = html_text.main_text(f"<div>{body}</div>")
    assert want.count("\n") == 8
    for names in ("content with-sidebar", "post-body share", "contentWithSidebar", "has-sidebar"):
        assert html_text.main_text(f'<div class="{names}">{body}</div>') == want
    for names in ("article-comments", "share", "post share"):
        assert html_text.main_text(f'<article>{body}<div class="{names}">Send <a href=x>this page</a></div></article>') == want


BODY = "<p>Mills, stones, and rivers.</p><p>Light, water, and hills.</p>"


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<div id="header">My site</div><div>{BODY}</div><div class="copyright">2024 Me</div>', None),
        (f'<article>{BODY}</article><article class="teaser"><p>Another, story.</p></article>', None),
        (f'<div class="post"><div class="post-header"><h1>Title</h1></div>{BODY}</div>', "Title\n"),
        (f"<p>Press <button>Play</button> to start.</p>{BODY}", "Press to start.\n"),
        (f'<p class="social-study">A study.</p><p class="cookie-notice">We use cookies.</p>{BODY}', "A study.\n"),
        (f'<p>See <a href="x>this</a> and <a class="y">that</a>.</p>{BODY}', "See this and that.\n"),
        (f"<p title=\"a > b\" data-x='<b>no</b>'>Plain.</p>{BODY}", "Plain.\n"),
    ],
)
def test_names_quotes_and_inline_parts(page, text):
    assert html_text.main_text(page) == (text or "") + "Mills, stones, and rivers.\nLight, water, and hills."


@pytest.mark.parametrize("part", ["<div>a", "<b>a", '<a "', "<a <a '", "<div><li>a", "</i><div>", "<b><p>a</p>", "<td>", "<!--", "<p class='x"])
def test_time_grows_with_length_not_with_its_square(part):
    page = part * (1_000_000 // len(part))
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 20


@pytest.mark.parametrize(
    "page, text",
    [(None, ""), ("", ""), ("plain", "plain"), ("<p>a", "a"), ("a<script>1", "a"), ("<nav>x</nav>", ""), ("<p>&lt;b&gt; &#233;</p>", "<b> é"),
     ("<article><p>one</p></article><article><p>two</p></article>", "one\ntwo"), ("<div>" * 3000 + "deep", "deep")],
)  # one row per kind of odd page
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


def test_bpe_equals_the_tokenizers_library(spark, table, vocabulary, prose):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    texts = [*ODD_TEXTS, prose(3, 200), "aaaab" * 500, " " * 900, "I'm  it's\r\n\r\n 12½ <|endoftext|>x", "\x85\u3000中文 ñandú", "ababab" * 9]
    bpe = BpeColumns(spark, vocabulary)
    encoded = table(list(enumerate(texts))).select("doc_id", bpe.encode(F.col("text")).alias("ids"), bpe.count(F.col("text")).alias("n"), bpe.round_trip(F.col("text")).alias("r"))
    for row in encoded.withColumn("text", bpe.decode(F.col("ids"))).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want and row.n == len(want)
        decoded = library.decode(want, skip_special_tokens=False)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, want)), decoded)]
        assert row.text == decoded and tuple(row.r) == (len(want), *digests)


def test_token_count_of_very_long_white_space(spark, table, vocabulary):
    texts = ["a" + " " * 100_000 + "b", "\n" * 100_000]
    bpe = BpeColumns(spark, vocabulary)
    got = table(list(enumerate(texts))).select(bpe.count(F.col("text")), F.size(bpe.encode(F.col("text")))).collect()
    assert all(a == b for a, b in got) and len(got) == 2


def test_seam_check_agrees_with_exact_merging(vocabulary):
    with open(vocabulary, "rb") as f:
        model = ByteBpe(f.read())
    words = [w.encode() for w in ("unbelievableness", "thhereation", "éauxment", "aaaaaaaaaaa", "ingingering" * 8)]
    encoded = model.encode_words([w.decode() for w in words])
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoded] == [model.merge(w) for w in words]


def plain_spans(text):
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    out = []
    for kind, form in forms.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


#: Invented addresses and numbers.
PRIVATE = [
    "😀 write to ann.lee+x@mail.example.com, or a@b.c_d@e.f now", "1.2.3.4.5.6.7.8 and 999.1.1.1 or 010.0.0.255", "pay 4539 1488 0343 6467 or 4539-1488-0343-6468",
    "+1 (456) 555-2186 x +12 34 +44 20 7946 0958 1.2.3.4", "@@a@b @a.b a@.b a@b..c", "9" * 3000 + "." + "a" * 3000, "4539148803436467@x.org", "", None,
]


def test_well_formed_personal_data(table):
    found = personal_data.find_personal_data(table([*enumerate(PRIVATE), (None, "x@y.zz"), (0, PRIVATE[0])]))
    rows = found.select("doc_id", personal_data.listed(list(personal_data.FORMS)).alias("spans")).collect()
    assert len(rows) == len(PRIVATE) + 2
    for row in rows:
        text = "x@y.zz" if row.doc_id is None else PRIVATE[row.doc_id]
        assert row.spans == ",".join(plain_spans(text))


def test_identifiers_are_learned_from_context_and_masked(table, prose):
    known = [(i, f"{prose(i, 5)} contact: user{i}@mail.example.com thanks 12") for i in range(30)]
    new = [(100, "mill river contact: qx77-ab91-zz thanks stone"), (101, "mill river 2024-2025x stone"), (102, None)]
    docs = table(known + new)
    out = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert out[100].text == "mill river contact: <OTHER> thanks stone" and out[100].n_chars == len(out[100].text)
    assert out[101].text == new[1][1] and out[102].text is None
    assert "contact: <EMAIL> thanks" in out[3].text and len(out) == 33 and out[3].key == "k"


def test_identifiers_of_any_form_are_learned(table):
    """All names and numbers are invented."""
    name = lambda i: "".join(chr(97 + i // k % 26) for k in (1, 26)) + "lee"
    rows = [(i, f"write to {name(i)}@mail.example.com today") for i in range(30)]
    rows += [(100 + i, f"please ring +1 (743) 555-{3800 + i} tonight") for i in range(30)]
    new = {
        200: ("we write to GB82 WEST 1234 5698 7654 32 often", "we write to <OTHER> often"), 201: ("they ring x7 at noon", "they ring <OTHER> at noon"),
        202: (f"they ring {'k9' * 40}, always", "they ring <OTHER>, always"), 203: ("page 12 of 30", "page 12 of 30"),
        204: ("or +1 (843)\n555-4081 then", "or <OTHER> then"),
        205: ("des +1 (826) 555-4081 190.137.223.204 du", "des <OTHER> <IP> du"),
    }
    out = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(rows + [(i, t) for i, (t, _) in new.items()])).collect()}
    assert {i: out[i] for i in new} == {i: masked for i, (_, masked) in new.items()}


def test_packing_places_every_token_once(spark, prose):
    lengths = {1: 9000, 2: 4096, 3: 1, 4: 0, 5: None, **{i: i * 7 % 700 + 1 for i in range(6, 300)}}
    docs = spark.createDataFrame([(i, n, "x") for i, n in lengths.items()], "doc_id bigint, size bigint, piece string")
    rows = packing.pack_documents(docs, F.col("size")).collect()
    total, bins = Counter(), {}
    for r in rows:
        total[r.doc_id] += r.n_tokens
        bins.setdefault((r.bin, r.bin_length), []).append((r.bin_start, r.bin_start + r.n_tokens))
    assert total == {i: n for i, n in lengths.items() if n}
    assert len({b for b, _ in bins}) == len(bins)
    for (_, length), spans in bins.items():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert length == min(n for n in packing.LENGTHS if n >= spans[-1][1])
    assert sum(total.values()) > 0.97 * sum(length for _, length in bins)
    assert packing.pack_documents(docs.limit(0), F.col("size")).count() == 0


def test_collisions_estimate_generalised_jaccard(spark):
    a, b = "x " * 6 + "y " * 2 + "z " * 4, "x " * 3 + "y " * 4 + "w " * 3  # smaller counts 3 + 2, larger 6 + 4 + 4 + 3
    texts = spark.createDataFrame([(i, s, t.replace("x", f"x{i}").replace("y", f"y{i}")) for i in range(300) for s, t in ((0, a), (1, b))], "i int, side int, text string")
    found = weighted_samples.fingerprints(texts, ["i", "side"])
    left, right = (found.filter(F.col("side") == s).select("i", F.col("samples").alias(f"s{s}")) for s in (0, 1))
    likeness = weighted_samples.likeness(F.col("s0"), F.col("s1"))
    near, spread = left.join(right, "i").agg(F.avg(likeness), F.stddev(likeness)).first()
    assert abs(near - 5 / 17) < 0.03
    assert spread < 0.06  # a single pair is judged closely too
    fewer = weighted_samples.fingerprints(texts, ["i", "side"], draws=20).join(found.withColumnRenamed("samples", "all"), ["i", "side"])
    assert fewer.filter(F.col("samples") == F.slice("all", 1, 20)).count() == 600


def test_edited_texts(table, prose):
    rows = {5: prose(1, 50), 9: prose(2, 20), 70000: None, 200000: "  ", 200001: prose(1, 50), 300000: "é😀a b"}
    got = {r.doc_id: r for r in weighted_samples.edited_likeness(table([*rows.items(), (5, rows[5]), (None, "x")])).collect()}
    assert set(got) == set(rows)
    ids = sorted(rows, reverse=True)
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, other = rows[i] or "", rows[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[5].fingerprint == got[200001].fingerprint != got[9].fingerprint
    assert got[200000].fingerprint == "" and got[200000].near_next == 1.0 and got[200001].near_next == 0.0


def test_words_ruled_out_early_change_no_fingerprint(spark, prose, monkeypatch):
    texts = spark.createDataFrame([(i, prose(i, n) + " again" * (i % 4)) for i, n in enumerate((1, 2, 5, 40, 300, 900))], "i int, text string")
    short = {r.i: r.samples for r in weighted_samples.fingerprints(texts, ["i"]).collect()}
    monkeypatch.setattr(weighted_samples, "SURE", 1e9)  # no word is ruled out
    assert {r.i: r.samples for r in weighted_samples.fingerprints(texts, ["i"]).collect()} == short


def test_few_rows_without_a_partner_pass_the_sieve(spark):
    keys = spark.range(4_000_000)
    rows = spark.range(3_999_000, 4_001_000)
    passed, rest = split_by_match(rows, rows["id"], F.col("id"), keys)
    assert passed.filter("id < 4000000").count() == 1000
    assert passed.filter("id >= 4000000").count() < 100
    assert passed.count() + rest.count() == 2000
