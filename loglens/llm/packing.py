"""Packing documents into training sequences of one length with little padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import bpe, ragged, resources

#: Tokens that a task packs together: over a thousand windows, and 32 MB of ids.
CHUNK_TOKENS = 8_000_000
#: Windows with at most this share left open are padded; the content of emptier ones is packed again.
PADDED_SHARE = 1 / 128
#: Pieces that leave a task at once: at most 4 MB of ids with windows of 4096 tokens.
PIECES = 256


class OpenWindows:
    """Windows by the room they have left, in a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node //= 2

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``size``, and that room."""
        node = size + self.leaves
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit(sizes: np.ndarray, window: int) -> list[list[int]]:
    """Windows as lists of piece numbers: each piece, largest first, goes where it fits most tightly."""
    contents: list[list[int]] = []
    tree = OpenWindows(window)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = tree.take(size)
        if found is None:
            contents.append([])
            found = len(contents) - 1, window
        contents[found[0]].append(piece)
        if found[1] > size:
            tree.add(found[0], found[1] - size)
    return contents


def place(doc_sizes: np.ndarray, window: int) -> np.ndarray:
    """Where each document's tokens go: rows of (document, start, length, sequence, offset).

    Documents longer than a window are first cut into full windows; best-fit
    decreasing places the rest.  What stands in windows left rather empty is
    laid end to end and cut anew, its last tokens into sequences whose lengths
    are powers of two, so that they need no padding.
    """
    full = doc_sizes // window
    doc = np.repeat(np.arange(len(doc_sizes)), full)
    start = ragged.expand(np.zeros(len(full), np.int64), full) * window
    rows = [np.stack([doc, start, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), np.int64)], axis=1)]
    sequence = len(doc)
    rest = np.flatnonzero(doc_sizes % window)
    sizes, begins = doc_sizes[rest] % window, full[rest] * window
    loose: list[int] = []
    placed = []
    for pieces in best_fit(sizes, window):
        if window - sizes[pieces].sum() > window * PADDED_SHARE:
            loose += pieces
            continue
        offset = 0
        for p in pieces:
            placed.append((rest[p], begins[p], sizes[p], sequence, offset))
            offset += int(sizes[p])
        sequence += 1
    left = int(sizes[loose].sum()) if loose else 0
    room = offset = 0
    for p in loose:
        begin, size = int(begins[p]), int(sizes[p])
        while size:
            if not room:
                room, offset = min(window, 1 << (left.bit_length() - 1)), 0
            length = min(size, room)
            placed.append((rest[p], begin, length, sequence, offset))
            begin, size, left, room, offset = begin + length, size - length, left - length, room - length, offset + length
            sequence += not room
    if placed:
        rows.append(np.array(placed, np.int64))
    return np.concatenate(rows).astype(np.int64)


def pieces_of(keys: list, ids: list[np.ndarray], sizes: list[np.ndarray], window: int) -> Iterator[pd.DataFrame]:
    """The pieces of packed documents, ``PIECES`` at a time, in sequences numbered from 0.

    ``ids`` are arrays of the ids of several documents each, ``sizes`` the
    numbers of ids of these documents.  Pieces are cut from the arrays, so the
    ids are never copied as a whole.
    """
    array = np.repeat(np.arange(len(sizes)), [len(s) for s in sizes])
    doc_begins = np.concatenate([np.cumsum(s) - s for s in sizes])
    doc_sizes, doc_keys = np.concatenate(sizes), pd.Series(keys, dtype=object).to_numpy()
    pieces = place(doc_sizes, window)
    for i in range(0, len(pieces), PIECES):
        doc, start, length, sequence, offset = pieces[i : i + PIECES].T
        cuts = zip(array[doc].tolist(), (doc_begins[doc] + start).tolist(), length.tolist())
        yield pd.DataFrame({
            "id": doc_keys[doc], "start": start, "length": length, "doc_tokens": doc_sizes[doc],
            "sequence_id": sequence, "offset": offset, "token_ids": [ids[k][a : a + n].tobytes() for k, a, n in cuts],
        })


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: the id, ``start`` (the document's tokens before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    and ``token_ids`` as little-endian unsigned 32-bit integers.  Every text is
    followed by ``end_id``.  Sequences hold ``window`` tokens once padded; a
    few are shorter, and then their length is a power of two.

    Tasks pack what they read, ``CHUNK_TOKENS`` at a time, so nothing is
    shuffled and memory is bounded by that chunk and the longest text.  A null
    or empty text is just ``end_id``.  Repeated rows are packed as often as
    they stand there, other columns are left out, and an empty table gives an
    empty result.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    name = resources.ship(docs.sparkSession, tokenizer_file)
    key = docs.schema[id_column].dataType.simpleString()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = bpe.encoder(resources.shipped(name))
        sequence = TaskContext.get().partitionId() << 40
        keys: list = []
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        held = 0

        def emit() -> Iterator[pd.DataFrame]:
            nonlocal sequence, held
            last = 0
            for frame in pieces_of(keys, ids, sizes, window):
                last = max(last, int(frame["sequence_id"].max()))
                yield frame.assign(sequence_id=frame["sequence_id"] + sequence)
            sequence += last + 1
            keys.clear(), ids.clear(), sizes.clear()
            held = 0

        for batch in batches:
            texts = ragged.as_text(batch["text"])
            for part in ragged.slices(texts, ragged.FEW_CHARACTERS):
                tokens, counts = encoder.encode(texts[part])
                ids.append(np.insert(tokens, np.cumsum(counts), end_id).astype("<u4"))
                sizes.append(counts + 1)
                keys += batch["id"].iloc[part].tolist()
                held += len(ids[-1])
                if held >= CHUNK_TOKENS:
                    yield from emit()
        if held:
            yield from emit()

    schema = f"id {key}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(packed, schema).withColumnRenamed("id", id_column)
