"""Operators that compare documents with one another, and archives and URL rules, against plain restatements."""

import gzip
import io
import random
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revline.llm import fuzzy_lines, jobs, shingle_join, similar_sets, url_rules, warc
from revline.operators.components import connected_components
from revline.session import run_dir


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (200, 201), (201, 200), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    got = {r.node: r.root for r in found.collect()}
    nodes = {n for a, b in edges for n in (a, b) if a != b and a}
    assert got == roots(nodes, [e for e in edges if e[0]])
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def near_copies(prose):
    rows = {}
    for family in range(12):
        words = prose(family, 60 + 25 * family).split()
        for copy in range(7):  # each copy changes one more word, so some link only through others
            changed = words[:]
            for k in range(copy):
                changed[(k * 17 + 3) % len(words)] = f"new{family}x{k}"
            rows[family * 10 + copy] = " ".join(changed)
    return rows | {500: None, 501: "", 502: "One two", 503: "one  TWO", 504: "two one", 505: " \n"}


def test_shingle_join_finds_exactly_the_linked_groups(table, prose, monkeypatch):
    rows = near_copies(prose)
    sets = {i: shingle_set(t, 3) for i, t in rows.items()}
    links = [(a, b) for a in rows for b in rows if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) > 0]
    want = roots(rows, links)
    docs = table([*rows.items(), (3, rows[3]), (None, rows[3])])
    for block in (similar_sets.BLOCK_CHARS, 2000):  # small blocks deal a family to several tasks
        monkeypatch.setattr(similar_sets, "BLOCK_CHARS", block)
        got = shingle_join.similar_documents(docs, words=3, percent=90).collect()
        assert len(got) == len(rows) + 2
        for r in got:
            if r.doc_id is not None:
                assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id])
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_one_near_copy_stays(table, prose):
    rows = near_copies(prose)
    docs = table(rows.items())
    out = shingle_join.keep_one_of_each(docs, 3, 90)
    kept = {r.doc_id for r in out.collect()}
    assert out.columns == docs.columns
    assert {500, 501, 502, 504, 505} | {10 * f for f in range(12)} <= kept and 503 not in kept and 111 not in kept


def test_similar_lines_are_kept_once(table, prose):
    long, other = prose(1, 30), prose(2, 30)
    close = long.replace(long.split()[4], "changed", 1)
    rows = [(1, f"{long}\n\n{other}"), (2, f"{close}\nown line of two\nab"), (3, f"{long}\n{close}"), (4, None), (5, " \n"), (6, f"ab\n{other} x\nlast é😀 line"), (None, long)]
    out = {r.doc_id: r for r in fuzzy_lines.drop_repeated_lines(table(rows)).collect()}
    assert {i: r.text for i, r in out.items()} == {
        1: rows[0][1], 2: "own line of two\nab", 4: None, 5: " \n", 6: "last é😀 line", None: long
    }
    assert out[2].n_chars == len(out[2].text) and out[2].row == "r"
    assert fuzzy_lines.drop_repeated_lines(table(rows).limit(0)).count() == 0


def test_lines_at_the_threshold_share_a_band():
    draw = random.Random(5)
    text = lambda n: "".join(draw.choices(string.ascii_lowercase, k=n))
    n, lines = 3000, []
    for _ in range(n):  # 80 shared shingles and 10 of each line's own
        start = text(86)
        lines += [f"{start}A{text(9)}", f"{start}B{text(9)}"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2 * n)), pa.array(lines)], ["node", "text"])
    keys = [set() for _ in lines]
    for nodes, found in fuzzy_lines._band_keys(iter([batch])):
        for node, own in zip(nodes.tolist(), found.tolist()):
            keys[node].update(own)
    assert all(keys[i] & keys[i + 1] for i in range(0, 2 * n, 2))


def archive(pages):
    records = [warc.record(f"urn:page:{i}", f"http://x.example/{i}", p.encode()) for i, p in enumerate(pages)]
    return [gzip.compress(r) for r in records], records


def test_reader_salvages_what_follows_damage():
    members, plain = archive(["a" * 50, "b" * 5000, "c", "d" * 90])
    for parts in (members, plain):
        whole = b"".join(parts)
        assert [r["payload"][:1] for r in warc.salvage(io.BytesIO(whole))] == [b"a", b"b", b"c", b"d"]
        half = len(parts[1]) // 2
        overwritten = parts[1][:half] + b"0123456789" + parts[1][half + 10 :]
        for damage in (parts[1][:half], b"\x1f\x8b\x08junk WARC/1.0 junk", overwritten):
            rows = list(warc.salvage(io.BytesIO(parts[0] + damage + parts[2] + parts[3])))
            gaps = [r for r in rows if r.get("problem")]
            assert [r["payload"][:1] for r in rows if not r.get("problem")] == [b"a", b"c", b"d"]
            assert [(g["position"], g["n_bytes"]) for g in gaps] == [(len(parts[0]), len(damage))]
        cut = list(warc.salvage(io.BytesIO(whole[:-9])))
        assert len(cut) == 4 and cut[-1]["position"] + cut[-1]["n_bytes"] == len(whole) - 9
    assert list(warc.salvage(io.BytesIO(b""))) == []


def test_archived_pages_read_back(spark):
    rows = [(3, "http://a/\n b", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1"), (6, "u", "same"), (None, "u", "same")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id bigint, url string, html string, first int")
    got = warc.archived_pages(warc.archive_pages(pages, run_dir(spark, "archives"))).collect()
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        (1, 4, "response", None), (3, 4, "revisit", 1), (6, 4, "revisit", 1), (None, 4, "response", None),
        (2, 0, "response", None), (4, 0, "revisit", 2), (5, 14, "response", None),
    }
    assert len(got) == len(rows) and {r.payload_digest for r in got if r.page_id in (1, 3)} == {warc.digest_of(b"same")}


def test_fixed_url_rules(spark):
    urls = {
        "http://A.Example.org/es/1?x=/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"), "x://org?q": ("org", "", None, "allow"),
        "http://badexample.com/de/#a": ("badexample.com", "/de/", "com/de/", "block"), "nothing": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "a://b.net\n/c://d/": ("b.net\n", "/c://d/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, tokens string")
    rules = spark.createDataFrame([], "tokens array<string>, confidence double, support double")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, jobs.SITE_RULES, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_mined_rules_carry_over_to_unseen_urls(spark):
    def url(i):
        return f"http://{'win-casino' if i % 3 == 0 else 'daily-news'}{i % 7}.example.net/en/{i}"

    seen = spark.createDataFrame([(url(i), i % 3 == 0) for i in range(300)] + [(None, True), ("http://x/", None)], "url string, blocked boolean")
    rules = url_rules.mine_rules(seen)
    pages = spark.createDataFrame([(i, url(i)) for i in range(300, 600)], "page_id bigint, url string")
    got = url_rules.judge_urls(pages, [], rules)
    right = got.filter((F.col("verdict") == "block") == (F.col("page_id") % 3 == 0)).count()
    assert right >= 0.95 * 300


def test_lines_link_as_comparing_all_pairs_does(table, prose):
    """Close copies, chains that link through others, and junk whose lines share shingles but are not similar."""
    draw = random.Random(9)
    lines = [" ".join(w + draw.choice(["***", "###"]) for w in draw.choices("river stone mill light".split(), k=12)) for _ in range(150)]
    for family in range(6):
        words = prose(family, 25).split()
        for copy in range(9):
            words[copy * 2] = f"new{copy}"
            lines.append(" ".join(words))
    sets = [{t[i : i + 7] for i in range(len(t) - 6)} for t in lines]
    pairs = [(i, j) for i in range(len(lines)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = roots(range(len(lines)), pairs)
    assert 150 < len(set(want.values())) < len(lines)
    assert roots(range(len(lines)), fuzzy_lines.link_lines(lines)) == want
    side = np.array([i % 2 for i in range(len(lines))])
    across = [(i, j) for i, j in pairs if side[i] != side[j]]
    assert roots(range(len(lines)), fuzzy_lines.link_lines(lines, side)) == roots(range(len(lines)), across)
    kept = {r.doc_id for r in fuzzy_lines.drop_repeated_lines(table(enumerate(lines))).collect()}
    assert kept == set(want.values())


def test_large_corpora_get_keys_that_unrelated_lines_rarely_share(prose):
    unrelated = [prose(i, 6) for i in range(3000)]
    near = prose(1, 60)

    def shared(lines, n_lines):
        keys = np.concatenate(list(fuzzy_lines.line_keys(lines, *fuzzy_lines.bands_for(n_lines))))
        return keys.size - np.unique(keys).size

    assert 5 * shared(unrelated, 10**8) < shared(unrelated, 1000)
    assert shared([near, near + " and more"], 10**8) > 20
