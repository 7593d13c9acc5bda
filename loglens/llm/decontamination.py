"""Finding benchmark items in training texts.

The items stand in an inverted index with BM25 weights, divided by the weight
an item gives itself, so that a passage holding a whole item scores 1.  Items
longer than a passage surely holds are cut into parts, each indexed by itself;
one part is enough to retrieve its item.  Every passage of every text is a query.  As in block-max WAND, upper bounds decide
what is looked at: common words alone can't lift an item to the threshold, so
only items reached by a rarer word count, and blocks of items are skipped
unless their largest weights add up to the threshold.  What is retrieved is
then verified by the word sequences of the item's question and answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import ragged
from loglens.llm.bpe import normal

#: Parts of items in one index, about, which goes to every task; more make more indexes, each used on all texts.
INDEX_ITEMS = 4096
BLOCK_ITEMS = 16
#: Any run of ``PASSAGE_STEP`` words stands whole in some passage.
PASSAGE_WORDS, PASSAGE_STEP = 128, 64
K1, B = 1.2, 0.75


def text_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of letters or digits in lower case, and where each text's words begin."""
    flat, begins = ragged.characters([normal(t) for t in texts])
    kind = ragged.character_kinds()[flat]
    kind = np.where((kind == ragged.LETTER) | (kind == ragged.NUMBER), ragged.LETTER, ragged.SPACE).astype(np.uint8)
    starts, ends = ragged.runs(kind)
    return ragged.span_hashes(flat, starts, ends), np.searchsorted(starts, begins)


def question_and_answer(text: str) -> tuple[str, str]:
    """Up to the last question mark and what follows it; without one, the last sentence is the answer."""
    cut = text.rfind("?") + 1
    if not cut or not text[cut:].strip():
        ends = [m.end() for m in re.finditer(r"[.!?]\s+(?=\S)", text)]
        cut = ends[-1] if ends else cut or len(text)
    return text[:cut], text[cut:]


def item_parts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the number of words of each part of an item, and the item that each part belongs to."""
    words, begins = text_words(texts)
    lengths = np.diff(begins)
    cuts = np.maximum(1, -(-lengths // PASSAGE_STEP))
    owner = np.repeat(np.arange(len(texts)), cuts)
    starts = begins[owner] + lengths[owner] * ragged.expand(np.zeros(len(texts), np.int64), cuts) // cuts[owner]
    return words, np.diff(np.append(starts, len(words))), owner


class Frequencies(NamedTuple):
    """Ascending word hashes of all items, how many parts hold each, the number of parts and their mean length."""

    terms: np.ndarray
    held_by: np.ndarray
    parts: int
    mean_words: float


def item_frequencies(items: DataFrame) -> Frequencies:
    """Frequencies over the column ``text`` of all items."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, lengths, _ = item_parts(batch["text"].to_list())
            held = pd.DataFrame({"part": np.repeat(np.arange(len(lengths)), lengths), "term": words.view(np.int64)}).drop_duplicates()
            yield held.groupby("term", as_index=False).agg(parts=("part", "size")).assign(words=0)
            yield pd.DataFrame({"term": pd.array([None], "Int64"), "parts": len(lengths), "words": len(words)})

    counts = items.select("text").mapInPandas(count, "term long, parts long, words long")
    counts = counts.groupBy("term").agg(F.sum("parts").alias("parts"), F.sum("words").alias("words"))
    total = counts.where("term is null").first()
    held = counts.where("term is not null").select("term", "parts").toPandas()
    terms = held["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    parts, words = (total.parts, total.words) if total else (0, 0)
    return Frequencies(terms[order], held["parts"].to_numpy(np.int64)[order], parts, max(1.0, words / max(1, parts)))


class ItemIndex:
    """Inverted index of some benchmark items, weighted by the frequencies in all of them; built once and sent to the tasks."""

    def __init__(self, ids: list[int], texts: list[str], shingle_words: int, threshold: float, frequencies: Frequencies):
        self.ids = np.array(ids, np.int64)
        #: The item that each part belongs to.  Below, and in the postings, parts stand for items.
        words, lengths, self.owner = item_parts(texts)
        n_parts = len(lengths)
        item = np.repeat(np.arange(n_parts), lengths)
        self.terms, term = np.unique(words, return_inverse=True)
        pair, count = np.unique(item * len(self.terms) + term, return_counts=True)
        item, term = pair // max(1, len(self.terms)), pair % max(1, len(self.terms))
        held_by = np.bincount(term, minlength=len(self.terms))
        held_in_all = frequencies.held_by[np.searchsorted(frequencies.terms, self.terms)]
        idf = np.log(1 + (frequencies.parts - held_in_all + 0.5) / (held_in_all + 0.5))
        weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[item] / frequencies.mean_words))
        weight /= np.bincount(item, weights=weight, minlength=n_parts)[item]
        order = np.argsort(term, kind="stable")
        self.item, self.weight = item[order], weight[order]
        self.sizes = held_by
        self.begins = np.cumsum(held_by) - held_by

        self.blocks = -(-n_parts // BLOCK_ITEMS)
        # Common words: those in the most items, as long as no item gets half the threshold from them.
        for least in np.unique(np.append(held_by, 0)).tolist():
            self.common = held_by > least
            rest = np.bincount(item, weights=np.where(self.common[term], weight, 0), minlength=self.blocks * BLOCK_ITEMS)
            if rest.max() < threshold / 2:
                break
        #: The most that common words can add to an item of each block.
        self.common_bound = rest.reshape(self.blocks, BLOCK_ITEMS).max(axis=1)
        # Largest weight of each term in each block that holds it.
        place = np.repeat(np.arange(len(self.terms)), self.sizes) * self.blocks + self.item // BLOCK_ITEMS
        cells, first = np.unique(place, return_index=True)
        self.block, self.block_weight = cells % max(1, self.blocks), np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.block_sizes = np.bincount(cells // max(1, self.blocks), minlength=len(self.terms))
        self.block_begins = np.cumsum(self.block_sizes) - self.block_sizes

        self.parts = []
        for text in texts:
            hashes = [text_words([part])[0] for part in question_and_answer(text)]
            self.parts.append([(n := min(shingle_words, len(h)), np.unique(ragged.window_hashes(h, n))) if len(h) else None for h in hashes])

    def find_terms(self, words: np.ndarray) -> np.ndarray:
        """Term numbers of words, or -1."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def retrieve(self, words: np.ndarray, begins: np.ndarray, threshold: float) -> dict[tuple[int, int], float]:
        """Best score by (text, item) of all passages that reach the threshold with the item or a part of it."""
        term = self.find_terms(words)
        lengths = np.diff(begins)
        counts = np.where(lengths > 0, np.maximum(1, -(-(lengths - PASSAGE_WORDS) // PASSAGE_STEP) + 1), 0)
        text = np.repeat(np.arange(len(lengths)), counts)
        start = begins[text] + ragged.expand(np.zeros(len(counts), np.int64), counts) * PASSAGE_STEP
        size = np.minimum(PASSAGE_WORDS, begins[text + 1] - start)

        # Bounds from rarer words, added up for steps first: a passage is two neighbouring steps of its text.
        rare = np.flatnonzero((term >= 0) & ~self.common[term])
        owner = np.searchsorted(begins, rare, side="right") - 1
        steps = np.maximum(1, -(-lengths // PASSAGE_STEP))
        step_begins = np.cumsum(steps) - steps
        step = step_begins[owner] + (rare - begins[owner]) // PASSAGE_STEP
        hits = self.block_sizes[term[rare]]
        posting = ragged.expand(self.block_begins[term[rare]], hits)
        bound = np.bincount(np.repeat(step, hits) * self.blocks + self.block[posting], weights=self.block_weight[posting], minlength=(int(steps.sum()) + 1) * self.blocks)
        bound = bound.reshape(-1, self.blocks)
        first = step_begins[text] + (start - begins[text]) // PASSAGE_STEP
        second = np.where(first + 1 < step_begins[text] + steps[text], first + 1, len(bound) - 1)
        reached = bound[first] + bound[second]
        passages, blocks = np.nonzero(reached + self.common_bound >= threshold)

        found: dict[tuple[int, int], float] = {}
        for p in np.unique(passages).tolist():
            held = np.unique(term[start[p] : start[p] + size[p]])
            held = held[held >= 0]
            posting = ragged.expand(self.begins[held], self.sizes[held])
            score = np.bincount(self.item[posting], weights=self.weight[posting], minlength=self.blocks * BLOCK_ITEMS)
            for block in blocks[np.searchsorted(passages, p) : np.searchsorted(passages, p, side="right")].tolist():
                for item in (np.flatnonzero(score[block * BLOCK_ITEMS : (block + 1) * BLOCK_ITEMS] >= threshold) + block * BLOCK_ITEMS).tolist():
                    key = int(text[p]), int(self.owner[item])
                    found[key] = max(found.get(key, 0.0), float(score[item]))
        return found

    def overlap(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Shares of the item's question and answer whose word sequences stand in the text; 1 for a part without words."""
        return tuple(1.0 if part is None else float(np.isin(part[1], ragged.window_hashes(words, part[0])).mean()) for part in self.parts[item])


def find_items(
    docs: DataFrame, items: DataFrame, least_score: float = 0.5, least_overlap: float = 0.8, shingle_words: int = 5,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """One row per document and benchmark item in it.

    Columns: both ids, ``score`` of the best passage, ``question_overlap`` and
    ``answer_overlap``.  An item of over ``PASSAGE_STEP`` words has the score of
    its best part.  An item is in a document if a passage reaches
    ``least_score`` and the document holds ``least_overlap`` of the word
    sequences of both its question and its answer.  Words are weighted by their
    frequencies in all items, however many indexes these fill.  Null and empty texts and
    items match nothing, repeated documents give repeated rows, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    known = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).where("item is not null and trim(text) <> ''")
    known = known.dropDuplicates(["item", "text"])
    frequencies = item_frequencies(known)
    parts = -(-frequencies.parts // INDEX_ITEMS)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    schema = "id long, item long, score double, question_overlap double, answer_overlap double"
    result = spark.createDataFrame([], schema)
    for part in range(parts):
        own = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").toPandas()
        if own.empty:
            continue
        index = ItemIndex(own["item"].tolist(), own["text"].tolist(), shingle_words, least_score, frequencies)
        if not len(index.terms):
            continue
        sent = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            items = sent.value
            for batch in batches:
                texts, ids = ragged.as_text(batch["text"]), batch["id"].to_numpy()
                for piece in ragged.slices(texts, ragged.FEW_CHARACTERS):
                    words, begins = text_words(texts[piece])
                    found = []
                    for (text, item), score in items.retrieve(words, begins, least_score).items() if len(words) else ():
                        question, answer = items.overlap(item, words[begins[text] : begins[text + 1]])
                        if min(question, answer) >= least_overlap:
                            found.append((ids[piece.start + text], items.ids[item], min(1.0, score), question, answer))
                    yield pd.DataFrame(found, columns=["id", "item", "score", "question_overlap", "answer_overlap"])

        result = result.union(rows.mapInPandas(search, schema))
    return result.withColumnsRenamed({"id": id_column, "item": item_column})
