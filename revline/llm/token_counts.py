"""Counting the tokens of a SentencePiece BPE model without encoding most words.

No token of such a model reaches from a word into the next, so a text's count is
the sum of its words' counts. Which vocabulary strings are encoded as one token
when they stand alone is settled once, for all of them. Words found there count 1;
only the others are merged, each distinct one once for as long as it is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from revline.llm.recent import Recent

#: How models write a space.
SPACE = "▁"
#: A line feed is never merged with its neighbours. Spaces belong to the word after them.
WORDS = re.compile(r"\n| *[^ \n]+| +")
REMEMBERED = 300_000
#: Longer words are merged anew each time, so that memory stays bounded.
LONG_WORD = 64
#: Texts whose words are looked up together.
PART_TEXTS = 200


class PieceCounter:
    """Token counts for one model file: BPE without normalisation or user-defined symbols."""

    def __init__(self, definition: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(definition)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules, pieces = spec.normalizer_spec, [p.piece for p in spec.pieces if p.type == kinds.NORMAL]
        if (
            spec.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or any(p.type == kinds.USER_DEFINED for p in spec.pieces)
            or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        ):
            raise ValueError("expected a BPE model that keeps texts as they are and never merges across words or lines")
        self.model = SentencePieceProcessor(model_proto=definition)
        # the model puts a space before every text; a line feed keeps it apart from the word
        self.before = len(self.model.encode("\n"))
        vocabulary = [p.replace(SPACE, " ") for p in pieces]
        self.whole = {w for w, n in zip(vocabulary, self.merge(vocabulary)) if n == 1}
        self.merged = Recent(REMEMBERED)

    def merge(self, words: list[str]) -> list[int]:
        """Number of tokens of each word by exact merging."""
        return [len(ids) - self.before for ids in self.model.encode(["\n" + w for w in words], num_threads=1)]

    def count_all(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text, as the model would encode it; 0 for an empty one."""
        out: list[int] = []
        for at in range(0, len(texts), PART_TEXTS):
            rows = [WORDS.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts[at : at + PART_TEXTS]]
            others = set().union(*rows).difference(self.whole)
            self.merged.ensure(others, self.merge)
            # words of the vocabulary count 1
            out += [sum(map(self.merged.get, words, repeat(1))) for words in rows]
            for word in others:
                if len(word) > LONG_WORD:
                    del self.merged[word]
        return out


@lru_cache(maxsize=2)
def _counter(definition: bytes) -> PieceCounter:
    return PieceCounter(definition)


def piece_count(spark: SparkSession, path: str, text: Column) -> Column:
    """Number of tokens of ``text`` for the model file at ``path``, without begin, end or other added tokens; 0 for NULL.

    The file (a few MB whatever the corpus) is read once and broadcast. Strings
    of control tokens inside a text are ordinary text.
    """
    with open(path, "rb") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(definition.value)
        for texts in batches:
            yield pd.Series(counter.count_all(texts.fillna("").tolist()), index=texts.index, dtype="int64")

    return count(text)
