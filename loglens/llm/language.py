"""Language identification by unigram pieces, summed over all segmentations.

Each language has its own probability for every piece of a fixed public
vocabulary.  The probability of a word is the sum over all ways to cut it into
pieces, which a forward pass gives without listing them.  A text's words are
independent, so a task scores each distinct word once and remembers it.  Words
are runs of letters and of the marks that belong to them, however long.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import ragged, resources
from loglens.llm.bpe import normal

WORD_BEGIN = 0x2581
REMEMBERED = 1 << 19
#: Pieces looked up at once, about, which bounds the memory of a task.
LOOKED_UP = 1 << 21


@dataclass
class Pieces:
    """The vocabulary's pieces: hashes in ascending order, and characters of the longest; the last id is for any other single character."""

    hashes: np.ndarray
    longest: int

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        texts = sorted({normal(model.id_to_piece(i)) for i in plain})
        texts = [t for t in texts if t]
        flat, begins = ragged.characters(texts)
        return cls(np.unique(ragged.span_hashes(flat, begins[:-1], begins[1:] - 1)), max(map(len, texts)))

    def __len__(self) -> int:
        return len(self.hashes) + 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def letter_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case runs of letters and combining marks: the flat text, starts, ends and text numbers.  Marks alone are no word."""
    flat, begins = ragged.characters([normal(t) for t in texts])
    kind = ragged.character_kinds()[flat]
    letters = np.concatenate([[0], np.cumsum(kind == ragged.LETTER)])
    starts, ends = ragged.runs(np.where(ragged.combining()[flat], np.uint8(ragged.LETTER), kind))
    words = letters[ends] > letters[starts]
    starts, ends = starts[words], ends[words]
    return flat, starts, ends, np.searchsorted(begins, starts, side="right") - 1


def lattices(pieces: Pieces, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their numbers, and piece ids by (end, piece length, word), -1 where there is none."""
    lengths, longest = ends - starts, pieces.longest
    for n in np.unique(lengths).tolist():
        alike = np.flatnonzero(lengths == n)
        for words in np.array_split(alike, -(-len(alike) * (n + 1) * longest // LOOKED_UP)):
            codes = np.full((len(words), n + 1), WORD_BEGIN, "<u4")
            codes[:, 1:] = flat[starts[words][:, None] + np.arange(n)]
            ids = np.full((n + 2, longest + 1, len(words)), -1, np.int32)
            for size in range(1, min(n + 1, longest) + 1):
                begin = np.arange(n + 2 - size)[:, None] + np.arange(len(words)) * (n + 1)
                ids[size:, size] = pieces.find(ragged.span_hashes(codes.ravel(), begin, begin + size))
            single = ids[1:, 1]
            single[single < 0] = len(pieces) - 1
            yield words, ids


def forward(ids: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all segmentations of each prefix, by (end, word, language), and the log of each end's scale, by (end, word, 1)."""
    ends, sizes, words = ids.shape
    chance = np.vstack([chance, np.zeros(chance.shape[1])])  # id -1: no such piece
    sums = np.ones((ends, words, chance.shape[1]))
    log_scale = np.zeros((ends, words, 1))
    for end in range(1, ends):
        first = max(0, end - sizes + 1)
        before = sums[first:end] * np.exp(log_scale[first:end] - log_scale[end - 1])
        sums[end] = (chance[ids[end, end - first : 0 : -1]] * before).sum(axis=0)
        peak = sums[end].max(axis=1, keepdims=True)
        sums[end] /= peak
        log_scale[end] = log_scale[end - 1] + np.log(peak)
    return sums, log_scale


def backward(ids: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``forward``, for what follows each end."""
    ends, sizes, words = ids.shape
    turned = np.full_like(ids, -1)
    for size in range(1, min(ends, sizes)):
        turned[size:, size] = ids[size:, size][::-1]
    sums, log_scale = forward(turned, chance)
    return sums[::-1], log_scale[::-1]


def log_totals(sums: np.ndarray, log_scale: np.ndarray) -> np.ndarray:
    """Log of the sum over all segmentations of each whole word, by (word, language)."""
    return np.log(np.maximum(sums[-1], 1e-300)) + log_scale[-1]


def expected_counts(ids: np.ndarray, chance: np.ndarray, weight: np.ndarray, totals: np.ndarray) -> None:
    """Add to ``totals`` how often each piece is expected in the words; weight: by (word, language)."""
    ends, sizes, _ = ids.shape
    ahead, ahead_scale = forward(ids, chance)
    behind, behind_scale = backward(ids, chance)
    whole = log_totals(ahead, ahead_scale)
    for end in range(1, ends):
        for size in range(1, min(end + 1, sizes)):
            at = ids[end, size]
            ok = at >= 0
            if ok.any():
                share = weight[ok] * np.exp(ahead_scale[end - size, ok] + behind_scale[end, ok] - whole[ok])
                np.add.at(totals, at[ok], chance[at[ok]] * ahead[end - size, ok] * behind[end, ok] * share)


@dataclass
class LanguageModel:
    """Languages and the probability of each piece in each; sent to the tasks as one broadcast of fixed size."""

    languages: list[str]
    chance: np.ndarray


def train(
    docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    sample_documents: int = 12_000, rounds: int = 2,
) -> LanguageModel:
    """Learn piece probabilities by expectation maximisation from labelled texts.

    At most about ``sample_documents`` texts are used, drawn by a hash of the
    id and shared out evenly among the languages.  Rows without a text or a
    language are left out.  Tasks count words and then expected pieces; only
    sums by language and piece reach the driver.
    """
    spark = docs.sparkSession
    name = resources.ship(spark, vocabulary_file)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    rows = rows.dropna(subset=["text", "lang"])
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_documents / len(languages) / sizes[lang]))])
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in ragged.slices(texts := ragged.as_text(batch["text"])):
                flat, starts, ends, text = letter_words(texts[part])
                if len(starts):
                    lang = batch["lang"].iloc[part].map({x: i for i, x in enumerate(languages)}).to_numpy()[text]
                    hashes = ragged.span_hashes(flat, starts, ends) + lang.astype(np.uint64)
                    _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                    word = [flat[a:b].tobytes().decode("utf-32-le") for a, b in zip(starts[first], ends[first])]
                    yield pd.DataFrame({"word": word, "lang": lang[first], "n": n})

    counted = rows.where(drawn).mapInPandas(words, "word string, lang int, n long").groupBy("word", "lang").agg(F.sum("n").alias("n"))
    counted = counted.checkpoint()
    pieces = Pieces.load(vocabulary_file)
    chance = np.full((len(pieces), len(languages)), 1.0 / len(pieces))
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(chance)

        def expected(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            vocabulary, current = vocabulary_of(resources.shipped(name)), sent.value
            totals = np.zeros_like(current)
            for batch in batches:
                flat, begins = ragged.characters(batch["word"].tolist())
                weight = np.zeros((len(batch), len(languages)))
                weight[np.arange(len(batch)), batch["lang"]] = batch["n"]
                for at, ids in lattices(vocabulary, flat, begins[:-1], begins[1:] - 1):
                    expected_counts(ids, current, weight[at], totals)
            piece, lang = np.nonzero(totals)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": totals[piece, lang]})

        sums = counted.mapInPandas(expected, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        totals = np.full_like(chance, 0.1)
        totals[sums["piece"], sums["lang"]] += sums["n"]
        chance = totals / totals.sum(axis=0)
        sent.unpersist()
    return LanguageModel(languages, chance)


@lru_cache(maxsize=2)
def vocabulary_of(path: str) -> Pieces:
    return Pieces.load(path)


class WordScores:
    """Log probabilities of words in each language, remembered by hash."""

    def __init__(self, pieces: Pieces, chance: np.ndarray):
        self.pieces, self.chance = pieces, chance
        self.known, self.scores = np.zeros(0, np.uint64), np.zeros((0, chance.shape[1]))

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text by language, and its number of words."""
        flat, starts, ends, text = letter_words(texts)
        if not len(starts):
            return np.zeros((len(texts), self.chance.shape[1])), np.zeros(len(texts), np.int64)
        keys, first, place = np.unique(ragged.span_hashes(flat, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > REMEMBERED:
            self.known, self.scores = self.known[:0], self.scores[:0]
        new = ~np.isin(keys, self.known, assume_unique=True)
        if new.any():
            at = first[new]
            scores = np.zeros((len(at), self.chance.shape[1]))
            for words, ids in lattices(self.pieces, flat, starts[at], ends[at]):
                scores[words] = log_totals(*forward(ids, self.chance))
            where = np.searchsorted(self.known, keys[new])
            self.known = np.insert(self.known, where, keys[new])
            self.scores = np.insert(self.scores, where, scores, axis=0)
        each = self.scores[np.searchsorted(self.known, keys)][place]
        sums = [np.bincount(text, weights=each[:, k], minlength=len(texts)) for k in range(each.shape[1])]
        return np.stack(sums, axis=1), np.bincount(text, minlength=len(texts))


def identify(docs: DataFrame, model: LanguageModel, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the probability of that language among those learned.

    Whole texts are scored.  ``lang_pred`` is ``und`` with score 0 if the text is
    null or has no letter, or if the model knows no language.  Equal scores go
    to the first language in alphabetical order.  Repeated rows give repeated
    results, other columns are left out, and an empty table gives an empty
    result.
    """
    name = resources.ship(docs.sparkSession, vocabulary_file)
    sent = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = pickle.loads(sent.value)
        scores = WordScores(vocabulary_of(resources.shipped(name)), known.chance) if known.languages else None
        for batch in batches:
            out = pd.DataFrame({"lang_pred": np.full(len(batch), "und", object), "score": np.zeros(len(batch))})
            texts = ragged.as_text(batch)
            for part in ragged.slices(texts) if scores else ():
                sums, n = scores.score(texts[part])
                best = sums.argmax(axis=1)
                rows = np.arange(part.start, part.stop)[n > 0]
                chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                out.loc[rows, "lang_pred"] = np.array(known.languages, object)[best[n > 0]]
                out.loc[rows, "score"] = chance[n > 0]
            yield out

    return docs.select(F.col(id_column), predicted(F.col(text_column)).alias("p")).select(id_column, "p.lang_pred", "p.score")
