"""Quality rules over documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a policy (a version name and the rules it
enforces) is a mask over stored bits: trying another policy, or asking what one
rule costs, never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

MEASURES = {
    "n_words": "words: runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that rarely occur in prose",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a three-word window that the text holds twice or more",
    "n_capital_words": "words whose cased ASCII letters are all capitals",
}

Measure = Callable[[str], Column]

#: Rule name -> whether a document fails, given a function from measure to column. A rule's bit is its position.
RULES: dict[str, Callable[[Measure], Column]] = {
    "too_few_words": lambda m: m("n_words") < 50,
    "repeated_words": lambda m: 100 * m("n_repeat_words") > 50 * m("n_words"),
    "symbols": lambda m: 100 * m("n_symbols") > 25 * m("n_words"),
    "shouting": lambda m: 100 * m("n_capital_words") > 50 * m("n_words"),
    "repeated_lines": lambda m: 100 * m("n_dup_lines") > 50 * m("n_lines"),
    "word_length": lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words")),
}
Rules = dict[str, Callable[[Measure], Column]]


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    enforced: tuple[str, ...]

    def mask(self, rules: Rules) -> int:
        return sum(1 << i for i, name in enumerate(rules) if name in self.enforced)


BASE = Policy("base", ("too_few_words", "repeated_words"))
PROSE = Policy("prose-1", tuple(RULES))


def _repeated_window_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice."""
    n = len(words)
    if n < 4:
        return 0
    numbers: dict[bytes, int] = {}
    code = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    pairs = code[:-1] * len(numbers) + code[1:]
    if len(numbers) > 2_000_000:  # three factors would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + code[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(n - 2, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= repeated
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    text = text or ""
    words = text.encode().split()  # bytes split on exactly the six ASCII white space characters
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_window_words(words),
        sum(map(bytes.isupper, words)),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")


def _failed_bits(measure: Measure, rules: Rules) -> Column:
    bits = [F.when(fails(measure), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, fails in enumerate(rules.values())]
    return reduce(Column.bitwiseOR, bits)


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Rules = RULES) -> DataFrame:
    """One row per document: ``key``, every measure, and ``failed``, the bits of failed rules.

    A NULL text counts as empty, which fails ``too_few_words``. Rows are
    independent: repeated rows give repeated ledger rows, an empty table an
    empty ledger, and other columns of ``docs`` are not read.
    """
    measured = docs.select(F.col(key), _measures(F.col(text)).alias("_measured")).select(key, "_measured.*")
    return measured.withColumn("failed", _failed_bits(F.col, rules))


def passes(failed: Column, policy: Policy, rules: Rules = RULES) -> Column:
    """Whether the ledger's ``failed`` bits hold none of the policy's rules."""
    return failed.bitwiseAND(F.lit(policy.mask(rules)).cast("bigint")) == 0


def ablation(ledger: DataFrame, policy: Policy, rules: Rules = RULES) -> DataFrame:
    """What each enforced rule costs: ``rule, n_failed, n_only`` over all documents.

    ``n_only`` counts the documents that would be kept without that rule. The
    ledger is first counted by its masked bits, so no text or document is
    visited per rule.
    """
    mask = F.lit(policy.mask(rules)).cast("bigint")
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    enforced = [(name, 1 << i) for i, name in enumerate(rules) if name in policy.enforced]
    rule = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).cast("bigint").alias("bit")) for n, b in enforced]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("bits", "n", rule.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )


def keep_good_documents(docs: DataFrame, policy: Policy = PROSE, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the policy accepts, with their columns unchanged."""
    measured = _measures(F.col(text))
    return docs.filter(passes(_failed_bits(measured.getField, RULES), policy))
