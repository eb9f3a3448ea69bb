"""Byte-pair encoding of texts and decoding, exactly as a tokenizer file defines it.

Merging pairs one by one is only needed for some words. The longest tokens that fit, taken
from the left, are a proposal. It is the true encoding exactly when no merge would ever
cross a boundary between two of its tokens, and that can be told for each pair of
neighbours alone: until a first merge crosses their boundary, both grow as they would by
themselves. So the boundaries of all new words of a batch are tested together with numpy,
and only words that fail are merged.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: What byte-level tokenizers take for a word: English endings, runs of letters, of digits
#: and of other characters, each with one space before it, and white space.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of common characters only, twice as fast: Latin letters up to U+024F,
#: digits, white space and punctuation.
_LETTERS, _SPACE = "A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u024F", "\\t-\\r \x85\xA0"
_LATIN_WORD = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^{_SPACE}{_LETTERS}0-9]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_COMMON = {*map(chr, [*range(0x1C), *range(0x20, 0x250), *range(0x2010, 0x2028), 0x20AC])} - set("ªµº²³¹¼½¾")
#: A space that surely starts a word.
_GAP = regex.compile(r"(?<=\S) (?=\S)")
#: Characters after which a long text is cut at the next gap.
_PIECE = 1 << 20
#: Distinct words that a worker remembers.
_REMEMBERED = 1 << 19
#: Words that are looked up together.
_HELD = 1 << 17
_NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The character that stands for each byte in tokenizer files: printable bytes stand for
    themselves, the others take the characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(0x100)]


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.int64, sizes.sum()), sizes


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` itself, or copied to twice the room or more."""
    if size <= len(values):
        return values
    larger = np.zeros(max(size, 2 * len(values)), values.dtype)
    larger[: len(values)] = values
    return larger


class _Texts(dict):
    """The bytes of each token; none for unknown ids."""

    def __missing__(self, token: int) -> bytes:
        return b""

    def join(self, ids: np.ndarray) -> str:
        return b"".join(map(self.__getitem__, ids.tolist())).decode("utf-8", "replace")


class BytePairs:
    """Encoder and decoder of a byte-level BPE tokenizer file, given as its JSON text.

    Special tokens in a text become their ids, as the file's own library does by default.
    Files with another kind of model, splitting or normalisation are refused.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, splitter = parts["model"], parts["pre_tokenizer"] or {}
        plain = {"dropout": None, "continuing_subword_prefix": "", "end_of_word_suffix": "", "byte_fallback": False, "ignore_merges": False}
        if (
            model.get("type") != "BPE" or parts["normalizer"] or parts["post_processor"] or splitter.get("type") != "ByteLevel"
            or splitter["add_prefix_space"] or not splitter.get("use_regex", True)
            or any((model.get(name) or other) != other for name, other in plain.items())
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in parts["added_tokens"])
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.definition = definition
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        as_bytes = lambda token: bytes(byte_of[letter] for letter in token)
        vocabulary = {as_bytes(token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.texts = _Texts({i: token for token, i in vocabulary.items()} | {i: token.encode() for token, i in self.special.items()})
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocabulary[as_bytes(m[side])] for m in merges], np.int64) for side in (0, 1))
        made = np.array([vocabulary[as_bytes(a + b)] for a, b in merges], np.int64)
        self._index(left, right, made, max(self.texts) + 1)
        self.merges = {(a, b): (rank, t) for rank, (a, b, t) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        # A token that merging does not make from its own bytes can't be proposed.
        proposed = {t for t, rank in zip(made.tolist(), (self.first_crossing(left, right) == self.rank[made]).tolist()) if rank}
        self.proposed = {token: i for token, i in vocabulary.items() if len(token) == 1 or i in proposed}
        self.bytes = [vocabulary.get(bytes([b])) for b in range(256)]
        if None in self.bytes:
            raise ValueError("the vocabulary lacks single bytes")
        self.longest: dict[bytes, int] = {}
        for token in self.proposed:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        self._forget()

    def _index(self, left: np.ndarray, right: np.ndarray, made: np.ndarray, size: int) -> None:
        """How each token is made, and a sorted table of the merges."""
        self.rank, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        if len(np.unique(made)) < len(made) or (np.maximum(self.rank[left], self.rank[right]) >= np.arange(len(made))).any():
            raise ValueError("each token must be made by one merge, after its parts")
        self.width = size
        order = np.argsort(left * size + right)
        self.pairs, self.pair_ranks = (left * size + right)[order], order

    def __reduce__(self):
        return BytePairs, (self.definition,)

    def first_crossing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of neighbouring tokens, the rank of the first merge that crosses
        their boundary when their bytes are merged together; a huge number if none does.

        Goes back in time from the finished tokens: the later made of the two tokens at the
        boundary is split, and of merges between the two that then touch, those count which
        come before the split. Equal merges run from left to right, so on the right side a
        merge as early as the split counts too."""
        found = np.full(len(left), _NEVER)
        at, a, b, until = np.arange(len(left)), left.copy(), right.copy(), np.full(len(left), _NEVER)
        while len(at):
            keys = a * self.width + b
            place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.where(self.pairs[place] == keys, self.pair_ranks[place], _NEVER)
            crossing = rank < until
            found[at[crossing]] = np.minimum(found[at[crossing]], rank[crossing])
            split_left, going = self.rank[a] > self.rank[b], np.maximum(self.rank[a], self.rank[b]) >= 0
            until = np.where(split_left, self.rank[a], self.rank[b] + 1)
            a, b = np.where(split_left, self.right[a], a), np.where(split_left, b, self.left[b])
            at, a, b, until = at[going], a[going], b[going], until[going]
        return found

    def propose(self, word: bytes) -> list[int]:
        """The longest tokens that fit, from the left."""
        found, start, end = [], 0, len(word)
        while start < end:
            stop = min(end, start + self.longest.get(word[start : start + 3], 2))
            while (token := self.proposed.get(word[start:stop])) is None:
                stop -= 1
            found.append(token)
            start = stop
        return found

    def merge(self, word: bytes) -> list[int]:
        """The tokens after all merges, the lowest rank first, from left to right."""
        tokens, merges = [self.bytes[b] for b in word], self.merges
        following, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        ready = [(*m, i) for i, pair in enumerate(zip(tokens, tokens[1:])) if (m := merges.get(pair))]
        ready = [(rank, i, made) for rank, made, i in ready]
        heapq.heapify(ready)
        while ready:
            rank, i, made = heapq.heappop(ready)
            j = following[i]
            if j == len(word) or tokens[i] is None or merges.get((tokens[i], tokens[j]), (None,))[0] != rank:
                continue
            tokens[i], tokens[j], following[i] = made, None, following[j]
            if following[j] < len(word):
                before[following[j]] = i
            for k in (before[i], i):
                if k >= 0 and following[k] < len(word) and (m := merges.get((tokens[k], tokens[following[k]]))):
                    heapq.heappush(ready, (m[0], k, m[1]))
        return [token for token in tokens if token is not None]

    def learn(self, words: list[str]) -> None:
        """Encodes new words and remembers them."""
        raw = [word.encode() for word in words]
        found = [[token] if (token := self.proposed.get(word)) is not None else self.propose(word) for word in raw]
        tokens, sizes = _flat(found)
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inner] * self.width + tokens[inner + 1], return_inverse=True)
        crossed = self.first_crossing(pairs // self.width, pairs % self.width) < _NEVER
        if crossed.any():
            for i in np.unique(owner[inner[crossed[which]]]).tolist():
                found[i] = self.merge(raw[i])
            tokens, sizes = _flat(found)
        self._remember(words, tokens, sizes)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.starts = np.empty(1 << 16, np.int32), np.zeros(1 << 16, np.int64)
        self._remember(list(self.special), np.array([*self.special.values()], np.int64), np.ones(len(self.special), np.int64))

    def _remember(self, words: list[str], tokens: np.ndarray, sizes: np.ndarray) -> None:
        """Word ``i`` of all has the tokens from ``starts[i]`` to ``starts[i + 1]``. Plain
        arrays spare Python's memory management millions of small objects."""
        n = len(self.known)
        used = self.starts[n]
        self.tokens = _with_room(self.tokens, used + len(tokens))
        self.starts = _with_room(self.starts, n + len(words) + 1)
        self.tokens[used : used + len(tokens)] = tokens
        self.starts[n + 1 : n + 1 + len(words)] = used + np.cumsum(sizes)
        self.known.update(zip(words, range(n, n + len(words))))

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, in bounded lists. Special tokens are words of their own."""
        parts = [text]
        if any(token in text for token in self.special):
            longest_first = sorted(self.special, key=len, reverse=True)
            parts = regex.split("(" + "|".join(map(regex.escape, longest_first)) + ")", text)
        for k, part in enumerate(parts):
            if k % 2:
                yield [part]
                continue
            start = 0
            while start < len(part):
                gap = _GAP.search(part, start + _PIECE)
                end = gap.start() if gap else len(part)
                yield self._split(part[start:end])
                start = end

    def _split(self, piece: str) -> list[str]:
        characters = set(piece)
        if characters <= _COMMON:
            return _LATIN_WORD.findall(piece)
        if any(unicodedata.category(c) == "Cn" for c in characters):
            # Newer characters: only the file's own library tells if it takes them for letters.
            return [piece[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(piece)]
        return _WORD.findall(piece)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        ids, ends, held, marks, before = [np.empty(0, np.int32)], [np.zeros(1, np.int64)], [], [], 0

        def look_up() -> int:
            found, sums = self._look_up(held)
            ids.append(found)
            ends.append(before + sums[marks])
            held.clear()
            marks.clear()
            return before + len(found)

        for text in texts:
            for words in self.words(text):
                held += words
                if len(held) > _HELD:
                    before = look_up()
            marks.append(len(held))
        look_up()
        return np.concatenate(ids), np.diff(np.concatenate(ends))

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in a row, and how many there are before each word and after the last."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        if new := set(words).difference(self.known):
            self.learn(list(new))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        starts = self.starts[at]
        sums = np.zeros(len(words) + 1, np.int64)
        np.cumsum(self.starts[at + 1] - starts, out=sums[1:])
        return self.tokens[np.repeat(starts - sums[:-1], np.diff(sums)) + np.arange(sums[-1])], sums

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids. Unknown ids are left out, and bytes that are no UTF-8 become
        the replacement character."""
        return self.texts.join(ids)


def token_ids(tokenizer: BytePairs, text: Column) -> Column:
    """The token ids of each whole text, an array; a null text has none."""
    shared = SparkSession.active().sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes = shared.value.encode(text.as_py() or "" for text in texts)
        return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), ids)

    return encode.asNondeterministic()(text)


def tokens_and_text(tokenizer: BytePairs, text: Column) -> Column:
    """A struct of the ``ids`` of each whole text and the ``text`` decoded from them. Doing both
    in one step spares a second set of Python workers. A null text is like an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(tokenizer)

    @F.arrow_udf("ids array<int>, text string")
    def both(texts: pa.Array) -> pa.Array:
        ids, sizes = shared.value.encode(text.as_py() or "" for text in texts)
        ends = np.cumsum([0, *sizes], dtype=np.int32)
        decoded = pa.array((shared.value.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])), pa.string(), size=len(sizes))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, ids), decoded], ["ids", "text"])

    return both.asNondeterministic()(text)


def token_text(tokenizer: BytePairs, ids: Column) -> Column:
    """The text of each array of token ids; null for null."""
    shared = SparkSession.active().sparkContext.broadcast(tokenizer.texts)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([shared.value.join(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else None for row in rows], pa.string())

    return decode(ids)
