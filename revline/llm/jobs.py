"""Corpus jobs: each reads the tables of a folder and returns one operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.llm import (
    lexical_search, packing, personal_data, quality_rules, shingle_join, url_rules, vector_codes, warc, weighted_samples,
)
from revline.llm.bpe import BpeColumns
from revline.llm.fuzzy_lines import drop_repeated_lines
from revline.llm.html_text import extract_main_text
from revline.llm.joins import join_figures
from revline.llm.token_counts import piece_count
from revline.session import run_dir, stored

VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Tokens that a model reads at once.
CONTEXT = 4096
SITE_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(path: str | None, default: str = VOCABULARY) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default)


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each document goes in training sequences of 512 to 4,096 tokens; see ``packing.pack_documents``."""
    return pack(_table(spark, data_dir, "documents"), vocabulary)


def pack(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack documents by their number of BPE tokens."""
    bpe = BpeColumns(docs.sparkSession, _vocabulary(vocabulary))
    return packing.pack_documents(docs, bpe.count(F.col("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the well-formed spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = list(personal_data.FORMS)
    return found.select(
        "doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in kinds],
        F.sha2(personal_data.listed(kinds), 256).alias("base_sha256"),
        personal_data.listed([*kinds, personal_data.LEARNED]).alias("spans"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page below the shared folder and return what the archives say when read back."""
    archives = warc.archive_pages(_table(spark, data_dir, "pages"), run_dir(spark, "archives"))
    return warc.archived_pages(archives)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of every document with the verdicts of the base policy and the one for prose."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents"))
    failed = F.col("failed")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(failed, quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(failed, quality_rules.PROSE).alias("kept"), "failed",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy; see ``weighted_samples.edited_likeness``."""
    return weighted_samples.edited_likeness(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return shingle_join.similar_documents(_table(spark, data_dir, "documents"), words=3, percent=90)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with one line kept of each group of similar lines."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page URL: by the site rules, else by rules mined from labelled documents.

    A URL is labelled by the document whose number its path names; it counts as
    bad if that document is of low quality or toxic.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_rules.path_of(F.col("url")), "/([0-9]{1,18})", 1)
    labels = _table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    labelled = pages.withColumn("doc_id", F.when(number != "", number.cast("bigint"))).join(labels, "doc_id")
    return url_rules.judge_urls(pages, SITE_RULES, url_rules.mine_rules(labelled))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """BPE encoding of every document: number of tokens and digests of the ids and of the text decoded from them."""
    bpe = BpeColumns(spark, _vocabulary(vocabulary))
    encoded = _table(spark, data_dir, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("out"))
    return encoded.select("doc_id", "out.*")


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every embedding in hexadecimal, its error, the error of its label, and a digest of the codebooks."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    codebooks = vector_codes.learn_codebooks(vectors)
    if codebooks is None:
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    codes = vector_codes.encode_vectors(vectors, codebooks).select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    codes = stored(codes, "vector_codes")
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return join_figures(codes, errors, "label", "n").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's context."""
    docs = _table(spark, data_dir, "documents")
    n_tokens = piece_count(spark, _vocabulary(model, PIECE_MODEL), F.col("text"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest in wording to each benchmark item; see ``lexical_search.search``."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
