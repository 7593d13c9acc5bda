"""Periodic runs of words: lists, tables and loops that a text repeats over and over.

A run of period ``p`` with two whole periods holds two neighbouring points of the
grid 0, p, 2p, ...  For every period, pairs of neighbouring grid points with equal
words are extended both ways as far as the words agree, which takes n/1 + n/2 +
... pairs for n words.  How far two positions agree comes from an index of
sampled suffixes: after a few direct comparisons both positions fall into the
sample, and the rest is a minimum over a range of the sorted sample.

Documents spread over tasks; a task indexes some of them at a time, as one array
of word numbers with a separator of its own after each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Positions whose remainder by CYCLE is in COVER are sampled. Every difference of two remainders stands
#: between two members of COVER, so any two positions reach the sample together within CYCLE steps.
CYCLE, COVER = 7, (0, 1, 3)
SAMPLED = np.isin(np.arange(CYCLE), COVER)
STEPS = np.array([[next(d for d in range(CYCLE) if SAMPLED[(a + d) % CYCLE] and SAMPLED[(b + d) % CYCLE]) for b in range(CYCLE)] for a in range(CYCLE)])
#: Words that are indexed together; a longer document is indexed by itself.
BLOCK_WORDS = 200_000
#: Pairs of positions that are extended at a time.
PAIRS = 1_000_000
LEAST_WORDS = 12
SCHEMA = "id {id}, runs array<struct<start: long, length: long, period: long>>, text string"


class CommonWords:
    """How many words from two positions of the same document on are equal."""

    def __init__(self, words: np.ndarray, docs: np.ndarray):
        self.words = np.append(words, np.full(CYCLE, -1))
        places = np.flatnonzero(SAMPLED[np.arange(len(words)) % CYCLE])
        window = [self.words[places + k] for k in range(CYCLE)]
        keys = [(docs[places] << 32) | window[0]] + [(window[k] << 32) | (window[k + 1] & 0xFFFFFFFF) for k in range(1, CYCLE, 2)]
        order = np.lexsort(keys[::-1])
        new = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
        # Each level numbers the samples by twice as many words as the one before, until all differ.
        levels, width = [self.numbered(places, order, new)], CYCLE
        while not new.all():
            ahead = np.minimum(places + width, len(words))
            key = levels[-1][places].astype(np.int64) * (len(places) + 1) + levels[-1][ahead] + 1
            order = np.argsort(key, kind="stable")
            new = key[order][1:] != key[order][:-1]
            levels.append(self.numbered(places, order, new))
            width *= 2
        self.rank = levels[-1]
        self.lowest = [self.neighbours(places[order], levels)]
        while 2 ** len(self.lowest) <= len(self.lowest[0]):
            half, last = 2 ** (len(self.lowest) - 1), self.lowest[-1]
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def numbered(self, places: np.ndarray, order: np.ndarray, new: np.ndarray) -> np.ndarray:
        rank = np.full(len(self.words), -1, np.int32)
        rank[places[order]] = np.append(0, np.cumsum(new))[:len(places)]
        return rank

    def agree(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, compared one by one up to ``limit``, which is under CYCLE."""
        count = np.zeros(len(a), np.int64)
        for k in range(CYCLE - 1):
            count += (count == k) & (k < limit) & (self.words[np.minimum(a + k, len(self.words) - 1)] == self.words[np.minimum(b + k, len(self.words) - 1)])
        return count

    def neighbours(self, places: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Equal words of each sorted sample and the next one: whole levels first, then the rest."""
        a, b = places[:-1].copy(), places[1:].copy()
        for depth in reversed(range(len(levels) - 1)):
            step = (levels[depth][a] == levels[depth][b]) * CYCLE * 2 ** depth
            a += step
            b += step
        return a - places[:-1] + self.agree(a, b, np.full(len(a), CYCLE))

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = STEPS[a % CYCLE, b % CYCLE]
        count = self.agree(a, b, steps)
        synced = np.flatnonzero(count == steps)
        first, second = self.rank[a[synced] + steps[synced]], self.rank[b[synced] + steps[synced]]
        low, high = np.minimum(first, second), np.maximum(first, second)
        depth = np.frexp(high - low)[1] - 1
        for k in np.unique(depth):
            at = depth == k
            table = self.lowest[k]
            count[synced[at]] += np.minimum(table[low[at]], table[high[at] - 2 ** k])
        return count


def repeated_stretches(words: np.ndarray, docs: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows of start, end and smallest period; ``longest`` is the length of the longest document."""
    ahead, back, last = CommonWords(words, docs), CommonWords(words[::-1], docs[::-1]), len(words) - 1
    found, waiting, held = [np.zeros((0, 3), np.int64)], [], 0
    for period in range(1, longest // 2 + 1):
        points = np.flatnonzero(words[:-period:period] == words[period::period]) * period
        if len(points):
            waiting.append((points, np.full(len(points), period)))
            held += len(points)
        if waiting and (held >= PAIRS or period == longest // 2):
            at, step = (np.concatenate(part) for part in zip(*waiting))
            inside = docs[at] == docs[at + step]
            at, step = at[inside], step[inside]
            end = at + step + ahead.length(at, at + step)
            start = at + 1 - back.length(last - at, last - at - step)
            whole = end - start >= np.maximum(LEAST_WORDS, 2 * step)
            found.append(smallest_periods(np.stack([start, end, step], axis=1)[whole]))
            waiting, held = [], 0
    return smallest_periods(np.concatenate(found))


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch: multiples of a period find it again."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]


def collapsed(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs of some documents, the number of runs of each, and their texts with one period left of every run."""
    numbers = {word: k for k, word in enumerate(dict.fromkeys(word for text in texts for word in text))}
    sizes = np.array([len(text) for text in texts])
    firsts = np.cumsum(sizes + 1) - sizes
    # A separator stands before the first document and after each one.
    words = np.arange(sizes.sum() + len(texts) + 1) + len(numbers)
    docs = np.repeat(np.arange(len(texts) + 1), np.append(1, sizes + 1))
    for first, text in zip(firsts, texts):
        words[first:first + len(text)] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
    runs = repeated_stretches(words, docs, int(sizes.max(initial=0)))
    owner = docs[runs[:, 0]] - 1
    again = np.zeros(len(words) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 1], -1)
    kept = np.cumsum(again) == 0
    counts = np.bincount(owner, minlength=len(texts))
    short = [b" ".join([w for w, stays in zip(text, kept[first:]) if stays] if n else text) for text, first, n in zip(texts, firsts, counts)]
    return np.stack([runs[:, 0] - firsts[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1), counts, short


def blocks(texts: list[bytes | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Words of consecutive texts, some BLOCK_WORDS at a time, with the number of the first text."""
    first, block, size = 0, [], 0
    for k, text in enumerate(texts):
        # Bytes split at space and the five control characters from tab to carriage return.
        words = (text or b"").split()
        if block and size + len(words) > BLOCK_WORDS:
            yield first, block
            first, block, size = k, [], 0
        block.append(words)
        size += len(words)
    if block:
        yield first, block


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Periodic runs of every document: its id, ``runs`` by start and period, and ``text`` without the repetitions.

    A run is a stretch of words with a smallest period, of at least two periods
    and ``LEAST_WORDS`` words, that no neighbouring word continues.  ``start``
    counts words from 0.  The returned text keeps the first period of each run
    and joins words by one space.  Words are parted by ASCII white space.

    Null and empty texts have no runs and an empty text.  Repeated rows give
    repeated results, other columns are left out, and an empty table gives an
    empty result.  A task holds about 200 bytes for each word of its longest text.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1).to_pylist()):
                runs, counts, short = collapsed(texts)
                fields = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"])
                listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), fields)
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, listed, pa.array(short, pa.binary()).cast(pa.string())], ["id", "runs", "text"])

    found = rows.mapInArrow(scan, SCHEMA.format(id=rows.schema["id"].dataType.simpleString()))
    return found.withColumnRenamed("id", id_column)
