"""Byte-level BPE encoding by speculation and verification, and decoding.

A word is first cut greedily into the longest vocabulary tokens. That cut is the
true BPE result exactly if no two neighbouring tokens would have merged across
their seam, which one vectorised check settles for all neighbours of a batch.
Only words that fail it are merged step by step. Words repeat, so each worker
remembers a fixed number of those it met last.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from revline.llm.recent import Recent

#: How byte-level tokenizers split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Where a text has no white space but these two characters, each run of others, with the white space
#: before it, can be split into words on its own; such units repeat and are kept whole.
OTHER_SPACE = re.compile(r"[^\S \n]")
UNITS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
KEPT_UNITS = 150_000
#: Longer units are encoded anew each time, so that memory stays bounded.
LONG_UNIT = 256
#: Texts whose new units are learned together.
PART_TEXTS = 200
#: Words of at most so many bytes are merged together.
SHORT_WORD = 64
NEVER = 2**62


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteVocabulary:
    """The tokens of one vocabulary file in the format of the tokenizers library: all that decoding takes."""

    def __init__(self, definition: bytes):
        self._read(json.loads(definition))

    def _read(self, spec: dict) -> None:
        model = spec["model"]
        if model["type"] != "BPE" or spec["pre_tokenizer"] != {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True
        } or spec["normalizer"]:
            raise ValueError("expected a byte-level BPE vocabulary without normalizer or prefix space")
        as_byte = _byte_of_character()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            if token not in self.special:
                self.bytes_of[i] = bytes(as_byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


class ByteBpe(ByteVocabulary):
    """Encoder and decoder for one vocabulary file."""

    def _read(self, spec: dict) -> None:
        super()._read(spec)
        model, vocab = spec["model"], spec["model"]["vocab"]
        size = len(self.bytes_of)
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made = np.full(size, -1)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            x, y, z = vocab[a], vocab[b], vocab[a + b]
            self.merges[x, y] = (rank, z)
            if self.made[z] < 0:
                self.left[z], self.right[z], self.made[z] = x, y, rank
        self.made_by = np.array([z for _, z in self.merges.values()])
        keys = np.array([x * size + y for x, y in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([rank for rank, _ in self.merges.values()], dtype=np.int64)[order]
        # a token that its own merges would not build can never occur in a result
        merged = np.flatnonzero(self.made >= 0)
        built = merged[self.first_seam_merge(self.left[merged], self.right[merged]) == self.made[merged]]
        single = [i for i, b in enumerate(self.bytes_of) if len(b) == 1 and i not in self.special.values()]
        self.id_of = {self.bytes_of[i]: i for i in [*single, *built.tolist()]}
        self.id_of_byte = np.array([self.id_of[bytes([b])] for b in range(256)])
        self._build_trie()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known = Recent(KEPT_UNITS)

    def first_seam_merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the first merge across the seam between tokens ``a`` and ``b``; ``NEVER`` if they stay apart.

        Only pieces on the right edge of ``a`` and the left edge of ``b`` can meet,
        and only while neither has been merged into its own token. Of equal ranks
        the merge further left comes first.
        """
        first = np.full(len(a), NEVER)
        x, x_gone = a, np.full(len(a), NEVER)
        while (x >= 0).any():
            y, y_gone = b, np.full(len(b), NEVER)
            while (y >= 0).any():
                rank = np.where((x >= 0) & (y >= 0), self.rank_of(x * len(self.bytes_of) + y), NEVER)
                first = np.where((rank < x_gone) & (rank <= y_gone), np.minimum(first, rank), first)
                y, y_gone = np.where(y >= 0, self.left[y], -1), self.made[y]
            x, x_gone = np.where(x >= 0, self.right[x], -1), self.made[x]
        return first

    def _build_trie(self) -> None:
        """The tokens' beginnings as nodes: sorted keys ``node * 256 + byte``, the node each leads to, and nodes' tokens or -1."""
        node_of = {start: i for i, start in enumerate(sorted({token[:k] for token in self.id_of for k in range(len(token) + 1)}))}
        steps = np.array(sorted((node_of[start[:-1]] * 256 + start[-1], node) for start, node in node_of.items() if start))
        self.step_keys, self.step_nodes = steps[:, 0].copy(), steps[:, 1].copy()
        self.token_at = np.array([self.id_of.get(start, -1) for start in node_of])

    def propose(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest-match cuts of the words ``text[start:end]``: token ids, and the word of each."""
        word, at = np.arange(len(starts)), starts
        words, tokens = [], []
        while len(word):
            token, after = self._longest_tokens(text, at, ends[word])
            words.append(word)
            tokens.append(token)
            more = after < ends[word]
            word, at = word[more], after[more]
        word_of = np.concatenate(words)
        order = np.argsort(word_of, kind="stable")
        return np.concatenate(tokens)[order], word_of[order]

    def _longest_tokens(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each start, and where it ends; every byte is a token."""
        token, after = np.full(len(starts), -1), starts.copy()
        walking, at, node = np.arange(len(starts)), starts, np.zeros(len(starts), np.int64)
        while len(walking):
            key = node * 256 + text[at]
            step = np.minimum(np.searchsorted(self.step_keys, key), len(self.step_keys) - 1)
            on = self.step_keys[step] == key
            walking, at, node = walking[on], at[on] + 1, self.step_nodes[step[on]]
            found = self.token_at[node]
            hit = found >= 0
            token[walking[hit]], after[walking[hit]] = found[hit], at[hit]
            on = at < ends[walking]
            walking, at, node = walking[on], at[on], node[on]
        return token, after

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: lowest rank first, leftmost first among equals."""
        ids = [self.id_of[word[i : i + 1]] for i in range(len(word))]
        before, after = [*range(-1, len(ids) - 1)], [*range(1, len(ids) + 1)]
        merges = self.merges
        waiting = [(*m, i) for i, pair in enumerate(zip(ids, ids[1:])) if (m := merges.get(pair))]
        heapq.heapify(waiting)
        while waiting:
            _, merged, i = heapq.heappop(waiting)
            j = after[i]
            if ids[i] < 0 or j == len(ids) or merges.get((ids[i], ids[j]), (0, -1))[1] != merged:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = merged, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if m := merges.get((merged, ids[after[i]])):
                    heapq.heappush(waiting, (*m, i))
            if before[i] >= 0 and (m := merges.get((ids[before[i]], merged))):
                heapq.heappush(waiting, (*m, before[i]))
        return [i for i in ids if i >= 0]

    def merge_together(self, ids: np.ndarray, word_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for many short words at once, given the tokens of their bytes: one merge a word in each round."""
        done_ids, done_words = [], []
        ids, rank = ids.copy(), self.pair_rank(ids, word_of)
        while len(ids):
            first = np.flatnonzero(np.r_[True, word_of[1:] != word_of[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(ids)]))
            done = lowest == NEVER
            if done.any():
                done_ids.append(ids[done])
                done_words.append(word_of[done])
                ids, word_of, rank, lowest = ids[~done], word_of[~done], rank[~done], lowest[~done]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == lowest)
            at = at[np.r_[True, word_of[at[1:]] != word_of[at[:-1]]]]
            ids[at] = self.made_by[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, word_of, rank = ids[keep], word_of[keep], rank[keep]
            changed = np.unique(np.r_[at, at[at > 0] - 1])
            rank[changed] = self.pair_rank(ids, word_of, changed)
        words = np.concatenate(done_words)
        order = np.argsort(words, kind="stable")
        return np.concatenate(done_ids)[order], words[order]

    def pair_rank(self, ids: np.ndarray, word_of: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Rank of the merge of each token (or those ``at``) with the next one of its word; ``NEVER`` if there is none."""
        at = np.arange(len(ids)) if at is None else at
        after = np.minimum(at + 1, len(ids) - 1)
        rank = self.rank_of(ids[at] * len(self.bytes_of) + ids[after])
        return np.where((after > at) & (word_of[at] == word_of[after]), rank, NEVER)

    def rank_of(self, keys: np.ndarray) -> np.ndarray:
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], NEVER)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as 32-bit integers: speculate, verify, and merge exactly where the check fails."""
        raw = [w.encode() for w in words]
        text = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        ids, word_of = self.propose(text, ends - sizes, ends)
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, pair_of = np.unique(ids[inner] * len(self.bytes_of) + ids[inner + 1], return_inverse=True)
        meets = self.first_seam_merge(pairs // len(self.bytes_of), pairs % len(self.bytes_of)) < NEVER
        failed = np.zeros(len(words), bool)
        failed[word_of[inner[meets[pair_of]]]] = True
        right = ~failed[word_of]
        found = [(ids[right], word_of[right])]
        short = np.repeat(failed & (sizes <= SHORT_WORD), sizes)
        if short.any():
            found.append(self.merge_together(self.id_of_byte[text[short]], np.repeat(np.arange(len(words)), sizes)[short]))
        for i in np.flatnonzero(failed & (sizes > SHORT_WORD)).tolist():
            merged = self.merge(raw[i])
            found.append((np.array(merged), np.full(len(merged), i)))
        ids, word_of = (np.concatenate(part) for part in zip(*found))
        cut = ids[np.argsort(word_of, kind="stable")].astype(np.int32).tobytes()
        stops = (np.cumsum(np.bincount(word_of, minlength=len(words))) * 4).tolist()
        return [cut[a:b] for a, b in zip([0, *stops], stops)]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Token ids of each unit as 32-bit integers; a unit is one word, several, or a special token."""
        ids_of = {token: np.int32(i).tobytes() for token, i in self.special.items()}
        # most units are letters after at most one space, which is one word
        words = [[u] if u in ids_of or (u[1:] if u[0] == " " else u).isalpha() else WORDS.findall(u) for u in units]
        if new := list(set().union(*words).difference(ids_of)):
            ids_of.update(zip(new, self.encode_words(new)))
        return [b"".join(map(ids_of.__getitem__, own)) for own in words]

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; strings of special tokens become those tokens."""
        for at in range(0, len(texts), PART_TEXTS):
            yield from self._encode_part(texts[at : at + PART_TEXTS])

    def _encode_part(self, texts: list[str]) -> list[np.ndarray]:
        rows = []
        for text in texts:
            parts = self.split_special.split(text) if self.split_special else [text]
            units: list[str] = []
            for k, part in enumerate(parts):
                # the odd parts are special tokens
                units += [part] if k % 2 else (WORDS if OTHER_SPACE.search(part) else UNITS).findall(part)
            rows.append(units)
        wanted = set().union(*rows)
        self.known.ensure(wanted, self.encode_units)
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32) for units in rows]
        for unit in wanted:
            if len(unit) > LONG_UNIT:
                del self.known[unit]
        return out


class TokenCounter:
    """Only the number of tokens, from the tiktoken library."""

    def __init__(self, definition: bytes):
        vocabulary = ByteVocabulary(definition)
        special = set(vocabulary.special.values())
        ranks = {token: i for i, token in enumerate(vocabulary.bytes_of) if i not in special}
        self.definition = definition
        self.library = tiktoken.Encoding("own", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=vocabulary.special)

    def count(self, text: str) -> int:
        try:
            return len(self.library.encode(text, allowed_special="all"))
        except ValueError:  # the library's word pattern gives up on white space of very great length
            return len(next(_model(self.definition).encode_all([text])))


@lru_cache(maxsize=2)
def _model(definition: bytes) -> ByteBpe:
    return ByteBpe(definition)


@lru_cache(maxsize=2)
def _vocabulary(definition: bytes) -> ByteVocabulary:
    return ByteVocabulary(definition)


@lru_cache(maxsize=2)
def _counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


class BpeColumns:
    """Column functions over texts and token ids for the vocabulary file at ``path``.

    The file (a few MB whatever the corpus) is read once and broadcast.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            definition = spark.sparkContext.broadcast(f.read())

        @F.pandas_udf(ArrayType(IntegerType()))
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = _model(definition.value)
            for texts in batches:
                yield pd.Series(list(model.encode_all(texts.fillna("").tolist())), index=texts.index, dtype=object)

        @F.pandas_udf(StringType())
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            vocabulary = _vocabulary(definition.value)
            for rows in batches:
                yield pd.Series(["" if ids is None else vocabulary.decode(ids) for ids in rows], index=rows.index, dtype=object)

        @F.pandas_udf(LongType())
        def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            counter = _counter(definition.value)
            for texts in batches:
                yield pd.Series([counter.count(t) for t in texts.fillna("")], index=texts.index, dtype="int64")

        @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
        def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = _model(definition.value)
            decimal = list(map(str, range(len(model.bytes_of))))
            for texts in batches:
                rows = []
                for ids in model.encode_all(texts.fillna("").tolist()):
                    listed = ",".join(map(decimal.__getitem__, ids.tolist()))
                    rows.append((len(ids), sha256(listed.encode()).hexdigest(), sha256(model.decode(ids).encode()).hexdigest()))
                yield pd.DataFrame(rows, texts.index, ["n_tokens", "ids_sha256", "decoded_sha256"])

        self._encode, self._decode, self._count, self._round_trip = encode, decode, count, round_trip

    def encode(self, text: Column) -> Column:
        """Token ids of a text; none for NULL or empty text."""
        return self._encode(text)

    def count(self, text: Column) -> Column:
        """Number of token ids of a text."""
        return self._count(text)

    def decode(self, ids: Column) -> Column:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """What encoding and decoding a text gives: the number of tokens and digests of the ids and of the text decoded from them."""
        return self._round_trip(text)
