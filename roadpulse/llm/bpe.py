"""Byte-level byte-pair encoding and decoding by speculation and verification.

Encoding a word by its merges is slow, so each distinct word is first cut greedily
into the longest vocabulary entries. A cut is what merging would give exactly when
every two neighbouring tokens, merged on their own, would stay apart, and that test
runs on whole arrays of pairs. Only words that fail it are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import text_or_empty

# How byte-level vocabularies cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.iinfo(np.int64).max
REMEMBERED_PIECES = 500_000
SHORT_WORD = 64


def byte_of_symbol() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for one ``tokenizer.json`` of a byte-level BPE model."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as source:
            spec = json.load(source)
        symbols = byte_of_symbol()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {
            as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special
        }
        self.longest = max(map(len, self.ids))
        size = max([*self.ids.values(), *self.special.values()]) + 1
        tokens = [b""] * size
        for token, i in [*self.ids.items(), *((s.encode(), i) for s, i in self.special.items())]:
            tokens[i] = token
        self.length = np.array([len(t) for t in tokens])
        self.begin = np.concatenate([[0], np.cumsum(self.length)[:-1]])
        self.flat = np.frombuffer(b"".join(tokens), dtype=np.uint8)

        # Merge rank at which each token arises (-1: a single byte) and its two halves.
        self.rank: dict[tuple[int, int], tuple[int, int]] = {}
        self.born = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            a, b = as_bytes(a), as_bytes(b)
            i, j, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.rank[i, j] = rank, whole
            if self.born[whole] < 0:
                self.born[whole], self.left[whole], self.right[whole] = rank, i, j
        keys = np.array([i * size + j for i, j in self.rank], dtype=np.int64)
        order = np.argsort(keys)
        self.size, self.pair_keys = size, keys[order]
        self.pair_ranks = np.array([r for r, _ in self.rank.values()], dtype=np.int64)[order]
        self.pair_whole = np.array([t for _, t in self.rank.values()], dtype=np.int64)[order]
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        # Vocabulary entries that merging their own bytes does not give are never proposed.
        self.proposed = {t: i for t, i in self.ids.items() if self.merge(t) == [i]}

        self.words = regex.compile(WORDS)
        self.runs = re.compile(r" \s")
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding of one word: join the pair of lowest rank, leftmost first.

        Pairs wait in a heap, so that a very long word takes n log n steps.
        """
        ids = [self.ids[word[i : i + 1]] for i in range(len(word))]
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        heap = [
            (self.rank[p][0], i, *p) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if p in self.rank
        ]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.rank[a, b][1], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (p := (ids[k], ids[after[k]])) in self.rank:
                    heapq.heappush(heap, (self.rank[p][0], k, *p))
        return [i for i in ids if i >= 0]

    def propose(self, word: bytes) -> list[int]:
        """Greedy cut of a word into the longest tokens."""
        found, start, end, ids = [], 0, len(word), self.proposed
        while start < end:
            stop = min(end, start + self.longest)
            while word[start:stop] not in ids:
                stop -= 1
            found.append(ids[word[start:stop]])
            start = stop
        return found

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging their joined bytes gives the two again.

        Undoes the merges next to the seam, the latest first. The pair fails if the
        tokens met at the seam at any time would have merged before the next step.
        """
        apart = np.ones(len(left), dtype=bool)
        at, limit = np.arange(len(left)), np.full(len(left), NEVER)
        while len(at):
            key = left * self.size + right
            slot = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joins = np.where(self.pair_keys[slot] == key, self.pair_ranks[slot], NEVER) < limit
            apart[at[joins]] = False
            a, b = self.born[left], self.born[right]
            go = ~joins & (np.maximum(a, b) >= 0)
            undo_left = a > b
            # Of equal ranks the leftmost pair merges first.
            limit = np.where(undo_left, a, b + 1)[go]
            left, right = (
                np.where(undo_left, self.right[left], left)[go],
                np.where(undo_left, right, self.left[right])[go],
            )
            at = at[go]
        return apart

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """``merge`` for many short words at once.

        Every round joins, in each word, all pairs of the word's lowest rank: a merge
        only creates pairs of higher rank, so that is the order of single steps.
        """
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        found: list[list[int]] = [[] for _ in words]
        while len(ids):
            key = np.append(ids[:-1] * self.size + ids[1:], 0)
            slot = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            inside = np.append(owner[:-1] == owner[1:], False)
            rank = np.where(inside & (self.pair_keys[slot] == key), self.pair_ranks[slot], NEVER)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            counts = np.diff(np.append(starts, len(ids)))
            ended = lowest == NEVER
            flat = ids.tolist()
            for start, count, word in zip(
                starts[ended].tolist(), counts[ended].tolist(), owner[starts[ended]].tolist(), strict=True
            ):
                found[word] = flat[start : start + count]
            hit = (rank == np.repeat(lowest, counts)) & (rank != NEVER)
            # Of overlapping pairs (a run of one token) every second one joins.
            at = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(hit, -1, at))
            hit &= (at - run) % 2 == 1
            ids = np.where(hit, self.pair_whole[slot], ids)
            keep = ~np.append(False, hit[:-1]) & ~np.repeat(ended, counts)
            ids, owner = ids[keep], owner[keep]
        return found

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Exact encodings of words, by speculation and verification, as 32-bit integers."""
        raw = [w.encode() for w in words]
        cuts = [self.propose(w) for w in raw]
        flat = np.array([i for c in cuts for i in c], dtype=np.int64)
        owner = np.repeat(np.arange(len(cuts)), np.array([len(c) for c in cuts], dtype=np.int64))
        inside = owner[1:] == owner[:-1]
        pairs, which = np.unique((flat[:-1] * self.size + flat[1:])[inside], return_inverse=True)
        fits = self.stay_apart(pairs // self.size, pairs % self.size)[which]
        failing = np.unique(owner[1:][inside][~fits]).tolist()
        short = [i for i in failing if len(raw[i]) <= SHORT_WORD]
        for i, cut in zip(short, self.merge_all([raw[i] for i in short]), strict=True):
            cuts[i] = cut
        for i in failing:
            if len(raw[i]) > SHORT_WORD:
                cuts[i] = self.merge(raw[i])
        ids = np.array([i for c in cuts for i in c], dtype="<i4").tobytes()
        ends = [0, *accumulate(4 * len(c) for c in cuts)]
        return {w: ids[a:b] for w, a, b in zip(words, ends, ends[1:], strict=False)}

    def remember(self, pieces: set[str]) -> None:
        """Encode pieces of text not seen before and keep their ids as 32-bit integers."""
        new = [p for p in pieces if p not in self.known]
        if not new:
            return
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known.clear()
            new = list(pieces)
        words = [self.words.findall(p) for p in new]
        ids = self.learn(list({w for found in words for w in found}))
        for piece, found in zip(new, words, strict=True):
            self.known[piece] = b"".join([ids[w] for w in found])

    def pieces(self, text: str) -> list[str]:
        """Cut a text where a word can only begin: before single spaces.

        A text with longer runs of white space stays whole.
        """
        if self.runs.search(text):
            return self.words.findall(text)
        first, *rest = text.split(" ")
        return [first, *(" " + piece for piece in rest)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; special tokens spelled out in it become their ids."""
        parts = [self.specials.split(t) if any(s in t for s in self.special) else [t] for t in texts]
        # Parts at odd places are special tokens.
        cut = [[[p] if i % 2 else self.pieces(p) for i, p in enumerate(found)] for found in parts]
        self.remember({p for found in cut for pieces in found[::2] for p in pieces})
        ids = self.known.__getitem__
        return [
            np.frombuffer(
                b"".join(
                    np.int32(self.special[pieces[0]]).tobytes() if i % 2 else b"".join(map(ids, pieces))
                    for i, pieces in enumerate(found)
                ),
                dtype="<i4",
            )
            for found in cut
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        length = self.length[ids]
        shift = self.begin[ids] - np.concatenate([[0], np.cumsum(length)[:-1]]) if len(ids) else length
        return self.flat[np.repeat(shift, length) + np.arange(length.sum())].tobytes().decode(
            "utf-8", "replace"
        )


@lru_cache(maxsize=2)
def load_codec(tokenizer_file: str) -> BytePairCodec:
    return BytePairCodec(tokenizer_file)


def slices(texts: pa.Array, characters: int = 2_000_000) -> Iterator[list[str]]:
    """Texts in lists of about so many characters, to bound what is held at once."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size > characters:
            yield held
            held, size = [], 0
    yield held


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of each text: ``doc_id``, ``ids``.

    Null and empty texts have no ids. One row comes out per row, repeated rows and
    null ``doc_id`` included; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer_file)
        for batch in batches:
            ids = [i for texts in slices(batch.column(1)) for i in codec.encode(texts)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([np.empty(0, "<i4"), *ids])
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the decoded ``text`` of each row."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer_file)
        for batch in batches:
            texts = [codec.decode(np.asarray(ids.values)) if ids.is_valid else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                names=["doc_id", "ids", "text"],
            )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
