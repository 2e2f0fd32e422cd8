"""Lexical search, vector codes and token counts against plain restatements.

All texts and vectors are made up for the tests.
"""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revline.llm import lexical_search, vector_codes
from revline.llm.joins import join_figures
from revline.llm.recent import Recent
from revline.llm.token_counts import PieceCounter, piece_count

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def term_counts(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, top):
    """Every document scored for every item."""
    counts = [(i, term_counts(t)) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    length = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 50 + (50 * sum(c.values()) * n_docs) // length
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in term_counts(text) if t in c}
            score = sum(w * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weight.items())
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture
def corpus(prose):
    rows = [(i, prose(i % 40, 5 + 7 * (i % 40))) for i in range(200)]  # five copies of each text
    rows += [(i, "Mill mill RIVER") for i in range(200, 290)]  # more equal texts than are asked for
    return rows + [(300, None), (301, ""), (302, " .,\n"), (303, "élan Élan 3x"), (304, prose(50, 20_000)), (None, "mill river")]


def test_search_ranks_as_scoring_every_pair_does(spark, table, corpus, prose, monkeypatch):
    items = [(1, "Mill river élan"), (2, prose(3, 30)), (3, None), (4, "unheard-of"), (5, prose(50, 9) + " 3X"), (6, "mill")]
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    docs = table(corpus)
    want = ranked(corpus, items, 50)
    assert sum(r[0] == 6 for r in want) == 50
    for block, scores in ((8_000_000, 2_000_000), (60, 40)):  # small sizes search items one by one and add up in many steps
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
        monkeypatch.setattr(lexical_search, "SCORES", scores)
        assert sorted(map(tuple, lexical_search.search(docs, asked).collect())) == want
    few = lexical_search.search(docs.repartition(7), asked, top=3).collect()
    assert sorted(map(tuple, few)) == ranked(corpus, items, 3)


def test_search_of_nothing(spark, table):
    asked = spark.createDataFrame([(1, "mill")], "item_id bigint, text string")
    assert lexical_search.search(table([]), asked).count() == 0
    assert lexical_search.search(table([(1, "mill")]), asked.limit(0)).count() == 0
    assert lexical_search.search(table([(1, None)]), asked).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks and codes with one comparison after the other."""
    rows = [[math.floor(256 * x) for x in v] for _, v in vectors]
    width = len(rows[0]) // parts
    cut = [[row[p * width : p * width + width] for p in range(parts)] for row in rows]
    books = [[list(row[p]) for row in cut[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            of = [nearest(book, row[p])[1] for row in cut]
            for e in range(len(book)):
                if mine := [row[p] for row, i in zip(cut, of) if i == e]:
                    book[e] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [[nearest(book, row[p]) for p, book in enumerate(books)] for row in cut]
    return books, [(bytes(i for _, i in row), sum(d for d, _ in row)) for row in found]


def test_vector_codes_equal_plain_comparison(spark, monkeypatch):
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in draw.normal(0, 0.1, 8).astype(np.float32)]) for i in range(300)]
    vectors[7:9] = [(7, vectors[6][1]), (8, vectors[6][1])]  # equal entries: the lower index wins
    odd = [(900, None), (901, [0.5] * 7 + [None]), (902, [float("nan")] * 8), (903, [float("inf")] + [0.0] * 7), (904, [0.1] * 4), (905, [])]
    df = spark.createDataFrame(
        [(i, v, i % 3, "x") for i, v in vectors + odd], "vec_id bigint, embedding array<float>, code int, row string"
    ).repartition(5)
    monkeypatch.setattr(vector_codes, "STEP", 50)
    books = vector_codes.learn_codebooks(df, parts=4, entries=10)
    plain, want = plain_codes(vectors, 4, 10, 2)
    assert books.tolist() == plain
    got = vector_codes.encode_vectors(df, books).orderBy("row.vec_id").collect()
    assert [r.row.vec_id for r in got] == list(range(300)) and [r.row.code for r in got[:4]] == [0, 1, 2, 0]
    assert [(bytes(r.code), r.error) for r in got] == want
    close = vector_codes.decode_vector(want[0][0], books)
    assert abs(sum((close * 256 - 0.5 - np.floor(np.array(vectors[0][1]) * 256)) ** 2) - want[0][1]) < 1e-6


def test_vector_codes_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, None)], "vec_id bigint, embedding array<float>")
    books = vector_codes.learn_codebooks(df, parts=2)
    assert books.tolist() == [[[256]], [[512]]]
    assert [(bytes(r.code), r.error) for r in vector_codes.encode_vectors(df, books).collect()] == [(b"\0\0", 0)]
    assert vector_codes.learn_codebooks(df.filter("vec_id = 2"), parts=2) is None
    huge = spark.createDataFrame([(1, [3e38, -3e38])], "vec_id bigint, embedding array<float>")
    assert vector_codes.learn_codebooks(huge, parts=2).tolist() == [[[vector_codes.MOST]], [[-vector_codes.MOST]]]


def test_figures_reach_rows_of_frequent_rare_and_missing_keys(spark):
    rows = spark.range(5000).select("id", F.expr("case when id < 3000 then 1 when id < 3500 then null else id end").alias("k"))
    figures = rows.groupBy("k").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    got = {r.id: r.least for r in join_figures(rows, figures, "k", "n").collect()}
    assert got == {i: 0 if i < 3000 else 3000 if i < 3500 else i for i in range(5000)}
    assert join_figures(rows.limit(0), figures.limit(0), "k", "n").count() == 0


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_library(spark, table, model_path, prose):
    import random

    draw = random.Random(3)
    parts = [*" \n\t\r\0▁a1bé", "the", "<s>", "</s>", "<unk>", "<0x0A>", "  ", "ing", "世界", "😀", "　", " ", "x" * 70]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(3000)]
    texts += [prose(1, 30_000), "a" * 200_000, " " * 200_000, "\n" * 5000]
    library = SentencePieceProcessor(model_file=model_path)
    rows = [(i, t) for i, t in enumerate(texts)] + [(-1, None)]
    got = dict(table(rows).select("doc_id", piece_count(spark, model_path, F.col("text"))).collect())
    assert got == {i: len(library.encode(t or "")) for i, t in rows}


def test_only_words_outside_the_vocabulary_are_merged(model_path):
    with open(model_path, "rb") as f:
        counter = PieceCounter(f.read())
    merged = []
    merge = counter.merge
    counter.merge = lambda words: merged.extend(words) or merge(words)
    assert counter.count_all(["the river the zzxqy", "the zzxqy"]) == [3 + merge([" zzxqy"])[0], 1 + merge([" zzxqy"])[0]]
    assert merged == [" zzxqy"]


def test_recent_values_survive_a_full_memory():
    asked = []

    def compute(keys):
        asked.extend(keys)
        return [k * 2 for k in keys]

    held = Recent(3)
    for keys in ({"a", "b", "c", "d"}, {"a", "e"}, {"a", "f", "g"}, {"a", "h"}):
        held.ensure(keys, compute)
        assert all(held[k] == k * 2 for k in keys)
    assert sorted(asked) == list("abcdefgh")
