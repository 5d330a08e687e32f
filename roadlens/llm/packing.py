"""Pack tokenized documents into training sequences with bounded-space best fit.

Each partition keeps a fixed number of open windows. A document goes into the window that it fills
best. When none has room, the fullest one takes the beginning of the document and is emitted, and
the rest is placed anew; so sequences are full, and documents are cut only at such edges and when
they are longer than a sequence. Windows still open at the end of a partition are merged across
partitions, level by level, and the last tokens form sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.operators.materialize import materialize
from roadlens.session import scratch_folder

SCHEMA = (
    "id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, open boolean"
)
OPEN_WINDOWS = 16
MERGED_PARTITIONS = 64
CACHED_WORDS = 600_000
WIDTH = 4  # bytes of a token id


#: A word of Latin letters, maybe with closing punctuation.
LATIN_WORD = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit integers; a missing word is encoded when asked for.

    Only for tokenizers that drop white space and never look across it, so that a text's tokens are
    those of its words in turn. Plain Latin words go straight to the tokenizer's model, after a
    trial that this gives the tokens of a full encoding.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        letters = [chr(i) for i in range(256) if LATIN_WORD.fullmatch(chr(i)) and chr(i).islower()]
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else None
        self.spelling = {ord(c): "".join(part for part, _ in split(c)) for c in letters} if split else {}
        trials = ["".join(letters), "Hello", "na\u00efve", "\u00c9t\u00e9", *letters]
        self.direct = all(self._latin(word) == self._full(word) for word in trials)

    def _full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _latin(self, word: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(word.lower().translate(self.spelling))
        return b"".join([token.id.to_bytes(WIDTH, "little") for token in tokens])

    def __missing__(self, word: str) -> bytes:
        match = LATIN_WORD.fullmatch(word) if self.direct else None
        if not match:
            ids = self._full(word)
        elif match[2]:
            ids = self[match[1]] + self[match[2]]
        else:
            ids = self._latin(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


class Windows:
    """Open windows of one task; ``pieces`` collects the rows of the sequences that are done."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.open: list[tuple[int, list[tuple]]] = []
        self.pieces: list[tuple] = []

    def emit(self, window: list[tuple], is_open: bool = False) -> None:
        offset = 0
        for piece in window:
            self.pieces.append((*piece, self.next_id, offset, is_open))
            offset += piece[2]
        self.next_id += 1

    def place(self, doc: int, start: int, ids: memoryview | bytes, doc_tokens: int) -> None:
        """Put tokens ``start`` onward of a document into windows; each piece is (doc, start, length, ...)."""
        ids = memoryview(ids)
        while length := len(ids) // WIDTH:
            best = min(
                (i for i, (used, _) in enumerate(self.open) if used + length <= self.size),
                key=lambda i: self.size - self.open[i][0],
                default=None,
            )
            if length >= self.size:
                used, window = 0, []
            elif best is not None:
                used, window = self.open.pop(best)
            elif len(self.open) < OPEN_WINDOWS:
                used, window = 0, []
            else:
                used, window = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][0]))
            taken = min(length, self.size - used)
            window.append((doc, start, taken, doc_tokens, bytes(ids[: taken * WIDTH])))
            if used + taken == self.size:
                self.emit(window)
            else:
                self.open.append((used + taken, window))
            start, ids = start + taken, ids[taken * WIDTH :]

    def merge_all(self) -> None:
        """Join the open windows into full ones, and the rest into lengths that are powers of two."""
        left = [piece for _, window in sorted(self.open, key=lambda w: -w[0]) for piece in window]
        total = sum(piece[2] for piece in left)
        self.open = []
        while total:
            size = self.size if total >= self.size else 1 << (total.bit_length() - 1)
            window, room = [], size
            while room:
                doc, start, length, doc_tokens, ids = left.pop(0)
                taken = min(room, length)
                window.append((doc, start, taken, doc_tokens, ids[: taken * WIDTH]))
                if taken < length:
                    left.insert(0, (doc, start + taken, length - taken, doc_tokens, ids[taken * WIDTH :]))
                room -= taken
            self.emit(window)
            total -= size

    def take(self) -> pa.RecordBatch:
        names = ["id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset", "open"]
        kinds = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2 + [pa.bool_()]
        columns = list(zip(*self.pieces)) or [[] for _ in names]
        self.pieces = []
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)


def _pack(batches: Iterator[pa.RecordBatch], path: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    tokens, windows = word_tokens(path), Windows(size, TaskContext.get().partitionId() << 32)
    end = end_id.to_bytes(WIDTH, "little")
    for batch in batches:
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            ids = tokens.encode(text.as_py() or "")
            windows.place(doc, 0, ids + end, len(ids) // WIDTH + 1)
            if len(windows.pieces) >= 2000:
                yield windows.take()
    for _, window in windows.open:
        windows.emit(window, is_open=True)
    yield windows.take()


def _merger(size: int, level: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Pack the open windows of several partitions again; their ids leave room for every level."""

    def merge(table):
        rows = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        windows = Windows(size, (level << 56) + (rows[0]["sequence_id"] & ((1 << 56) - 1)))
        for row in rows:
            windows.place(row["id"], row["start"], row["ids"], row["doc_tokens"])
        if last:
            windows.merge_all()
        for _, window in windows.open:
            windows.emit(window, is_open=True)
        return pa.Table.from_batches([windows.take()])

    return merge


def pack_documents(df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, size: int = 4096) -> DataFrame:
    """Pieces of all documents: ``key``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``, ``offset``.

    A document's tokens are those of its text and ``end_id``; every token lies in exactly one
    piece. ``ids`` holds them as little-endian 32-bit integers, ``start`` counts the document's
    tokens before the piece, and ``offset`` is the place in the sequence. Sequences hold ``size``
    tokens, but for the last few, whose lengths are smaller powers of two. NULL text counts as
    empty; rows with equal or NULL keys are documents of their own. ``tokenizer`` is the file of a
    tokenizer that drops white space, readable on every executor.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    # A compressed table takes far less room than a checkpoint: most bytes of small ids are alike.
    stored = f"{scratch_folder(df.sparkSession, 'packed-pieces')}/pieces"
    pieces = rows.mapInArrow(partial(_pack, path=tokenizer, end_id=end_id, size=size), SCHEMA)
    pieces.write.option("compression", "zstd").parquet(stored)
    packed = df.sparkSession.read.schema(SCHEMA).parquet(stored)
    done, left, level = packed.filter("NOT open"), packed.filter("open"), 1
    groups = ((packed.agg(F.max("sequence_id")).first()[0] or 0) >> 32) + 1
    while groups:
        groups = 0 if groups <= MERGED_PARTITIONS else -(-groups // MERGED_PARTITIONS)
        source = F.shiftright(F.col("sequence_id").bitwiseAND(F.lit((1 << 56) - 1)), 32)
        merged = left.groupBy(F.floor(source / MERGED_PARTITIONS**level).alias("g")).applyInArrow(
            _merger(size, level, last=not groups), SCHEMA
        )
        merged = materialize(merged)
        done, left, level = done.unionByName(merged.filter("NOT open")), merged.filter("open"), level + 1
    return done.drop("open").withColumnRenamed("id", key)
