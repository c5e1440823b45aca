"""Pack tokenized documents into fixed-length training sequences.

Every partition packs its own documents online: it keeps a fixed number of open
windows, places each document in the window it fits best, and when none has room
fills the fullest one with the document's head, emits it, and places the rest
again. At the end of the partition the open windows are merged. Memory is bounded
by the number of windows, nothing is shuffled, and at most one sequence of a
partition is shorter than the window.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.bpe import byte_of_symbol
from roadpulse.llm.common import text_or_empty

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@lru_cache(maxsize=2)
def load_encoding(tokenizer_file: str):
    """A fast encoder with the vocabulary, ids and special tokens of ``tokenizer_file``."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as source:
        spec = json.load(source)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_of_symbol()
    return tiktoken.Encoding(
        "byte_level",
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={
            bytes(symbols[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in special
        },
        special_tokens=special,
    )


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(text: str, tokenizer_file: str) -> np.ndarray:
    """The token ids of ``text``."""
    encoding = load_encoding(tokenizer_file)
    try:
        if any(special in text for special in encoding.special_tokens_set):
            return np.array(encoding.encode(text, allowed_special="all"), dtype="<u4")
        return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4")
    except ValueError:
        # The fast encoder gives up on very long runs of white space.
        return np.array(load_tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids, dtype="<u4")


class Packer:
    """Bounded-space best-fit packing of id arrays into windows of ``size`` ids.

    ``add`` and ``finish`` return finished sequences, each a list of pieces
    ``(doc_id, start, doc_tokens, ids)`` in order.
    """

    def __init__(self, size: int, open_windows: int):
        self.size = size
        self.pieces: list[list[tuple]] = [[] for _ in range(open_windows)]
        self.free = [size] * open_windows

    def add(self, doc_id, ids: np.ndarray) -> list[list[tuple]]:
        done, start, total = [], 0, len(ids)
        while total - start >= self.size:
            done.append([(doc_id, start, total, ids[start : start + self.size])])
            start += self.size
        while start < total:
            need = total - start
            room = min((f for f in self.free if f >= need), default=0) or min(self.free)
            best = self.free.index(room)
            taken = min(room, need)
            self.pieces[best].append((doc_id, start, total, ids[start : start + taken]))
            self.free[best] -= taken
            start += taken
            if not self.free[best]:
                done.append(self.pieces[best])
                self.pieces[best], self.free[best] = [], self.size
        return done

    def finish(self) -> list[list[tuple]]:
        """Merge what the open windows hold: full sequences and at most one shorter."""
        done, current, room = [], [], self.size
        for doc_id, start, total, ids in (p for window in self.pieces for p in window):
            while len(ids):
                taken = ids[:room]
                current.append((doc_id, start, total, taken))
                start, ids, room = start + len(taken), ids[len(taken) :], room - len(taken)
                if not room:
                    done.append(current)
                    current, room = [], self.size
        return done + [current] if current else done


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0, open_windows: int = 32
) -> DataFrame:
    """Cut and pack the texts of ``docs`` into sequences of at most ``size`` token ids.

    A document is its token ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Returns one row per piece: ``start`` counts the ids of the
    document before it, ``offset`` the ids of the sequence before it, and ``ids``
    holds the piece as little-endian 32-bit integers. Repeated rows, and rows with
    a null ``doc_id``, are packed like any other. An empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, last = Packer(size, open_windows), np.array([end_id], dtype="<u4")
        sequence = TaskContext.get().partitionId() << 32

        def rows(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            columns = [[] for _ in range(7)]
            for pieces in sequences:
                offset = 0
                for doc_id, start, total, ids in pieces:
                    values = (doc_id, start, len(ids), total, sequence, offset, ids.tobytes())
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            types = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        for batch in batches:
            done, held = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = token_ids(text.as_py(), tokenizer_file)
                done += packer.add(doc_id.as_py(), np.concatenate([ids, last]))
                held += len(ids)
                if held > 4_000_000:
                    yield rows(done)
                    done, held = [], 0
            yield rows(done)
        yield rows(packer.finish())

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        pack, PIECES
    )
