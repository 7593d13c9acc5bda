"""Byte-pair encoding of many words at once in numpy.

Words lie in one ragged array of symbols.  In each round every word applies
its own lowest-ranked pair, at all places where it stands, and words without
a pair leave the array; so the number of rounds follows the longest word, not
the number of words.  Text repeats words, so each task keeps what it has
encoded and encodes a word once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np

from loglens.llm import ragged

NO_PAIR = np.int64(2**40)
#: Words of more bytes go to the tokenizer library, whose queue suits one very long word better.
LONG_WORD = 2_000
#: Words that a task remembers before it starts afresh.
REMEMBERED = 1 << 20


def byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordEncoder:
    """Encodes texts by a tokenizer file that lower-cases, drops white space and marks word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.path = path
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int64)
        self.final = np.array([vocab[c + suffix] for c in byte_characters()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.markers = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marker_pattern = re.compile("(" + "|".join(map(re.escape, self.markers)) + ")") if self.markers else None
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.sizes = np.zeros(0, np.int64)
        self.begins = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def flat_text(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Normalised characters of the texts; a marker string becomes one code of its own."""
        marked = [i for i, t in enumerate(texts) if "|>" in t and self.marker_pattern and self.marker_pattern.search(t)]
        if not marked:
            return ragged.characters([normal(t) for t in texts])
        parts, begins, at = [], [0], 0
        codes = {m: ragged.FIRST_MARKER + i for i, m in enumerate(self.markers)}
        for text in texts:
            for piece in self.marker_pattern.split(text):
                parts.append(np.array([codes[piece]], "<u4") if piece in codes else ragged.characters([normal(piece)])[0])
                at += len(parts[-1])
            begins.append(at)
        return np.concatenate(parts), np.array(begins)

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        """The flat text, starts and ends of its words, and each word's text number.

        Texts with characters that Python doesn't know can't be parted into
        words here.  They come last, by number, with the library's token ids.
        """
        flat, begins = self.flat_text(texts)
        newer = np.unique(np.searchsorted(begins, np.flatnonzero(ragged.unassigned()[flat]), side="right") - 1).tolist()
        if newer:
            whole = {i: np.array(library(self.path).encode(texts[i], add_special_tokens=False).ids, np.int32) for i in newer}
            return *self.words(["" if i in whole else t for i, t in enumerate(texts)])[:4], whole
        starts, ends = ragged.runs(ragged.character_kinds()[flat], single=(ragged.NUMBER, ragged.MARKER))
        starts, ends = contractions(flat, starts, ends)
        return flat, starts, ends, np.searchsorted(begins, starts, side="right") - 1, {}

    def lookup(self, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word, its place among the remembered words; new words are encoded first."""
        keys, first, place = np.unique(ragged.span_hashes(flat, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != keys[inside]
        if new.any():
            sizes, ids = self.encode_words(flat, starts[first[new]], ends[first[new]])
            begins = len(self.pool) + np.cumsum(sizes) - sizes
            self.pool = np.concatenate([self.pool, ids.astype(np.int32)])
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.begins = np.insert(self.begins, at[new], begins)
            self.known = np.insert(self.known, at[new], keys[new])
            at = np.searchsorted(self.known, keys)
        return at[place]

    def encode_words(self, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each word, and all token ids in order."""
        lengths = ends - starts
        codes = flat[ragged.expand(starts, lengths)]
        is_marker = codes[np.cumsum(lengths) - lengths] >= ragged.FIRST_MARKER
        marker_codes = codes[codes >= ragged.FIRST_MARKER]
        codes = np.where(codes >= ragged.FIRST_MARKER, 32, codes)
        width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        raw = np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        n_bytes = np.add.reduceat(width, np.cumsum(lengths) - lengths) if len(lengths) else lengths
        word = np.repeat(np.arange(len(lengths)), n_bytes)
        symbols = self.inner[raw]
        last = np.cumsum(n_bytes) - 1
        symbols[last] = self.final[raw[last]]
        by_rounds = ~is_marker[word] & (n_bytes <= LONG_WORD)[word]
        done = [self.merge(symbols[by_rounds], word[by_rounds])]
        if is_marker.any():
            ids = np.array(list(self.markers.values()), np.int64)
            done.append((ids[marker_codes - ragged.FIRST_MARKER], np.flatnonzero(is_marker)))
        for w in np.flatnonzero(n_bytes > LONG_WORD):
            ids = np.array(library(self.path).encode(raw[word == w].tobytes().decode(), add_special_tokens=False).ids, np.int64)
            done.append((ids, np.full(len(ids), w)))
        ids, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return np.bincount(word, minlength=len(lengths)), ids[order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no word has a pair left; returns symbols and their words, each word's in order."""
        done_symbols, done_word = [], []
        rank = np.full(len(symbols), NO_PAIR)
        same = np.flatnonzero(word[1:] == word[:-1])
        rank[same] = self.ranks(symbols[same], symbols[same + 1])
        while len(symbols):
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(begins, len(word)))
            lowest = np.minimum.reduceat(rank, begins)
            active = np.repeat(lowest < NO_PAIR, sizes)
            if not active.all():
                done_symbols.append(symbols[~active])
                done_word.append(word[~active])
                symbols, word, rank = symbols[active], word[active], rank[active]
                sizes, lowest = sizes[lowest < NO_PAIR], lowest[lowest < NO_PAIR]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run such as "aaa" the pairs overlap: every second one counts.
            new_run = np.append(True, np.diff(hit) != 1)
            offset = np.arange(len(hit)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
            hit = hit[offset % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            at = hit - np.arange(len(hit))
            touched = np.unique(np.concatenate([at, at[at > 0] - 1]))
            rank[touched] = NO_PAIR
            touched = touched[touched + 1 < len(word)]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self.ranks(symbols[touched], symbols[touched + 1])
        if not done_symbols:
            return symbols, word
        return np.concatenate(done_symbols), np.concatenate(done_word)

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        flat, starts, ends, text, whole = self.words(texts)
        counts = np.zeros(len(texts), np.int64)
        if len(starts):
            at = self.lookup(flat, starts, ends)
            counts = np.bincount(text, weights=self.sizes[at], minlength=len(texts)).astype(np.int64)
        for i, ids in whole.items():
            counts[i] = len(ids)
        return counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of tokens of each text."""
        flat, starts, ends, text, whole = self.words(texts)
        ids, counts = np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        if len(starts):
            at = self.lookup(flat, starts, ends)
            ids = self.pool[ragged.expand(self.begins[at], self.sizes[at])]
            counts = np.bincount(text, weights=self.sizes[at], minlength=len(texts)).astype(np.int64)
        if whole:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            parts = [whole.get(i, part) for i, part in enumerate(parts)]
            ids, counts = np.concatenate(parts), np.array([len(part) for part in parts])
        return ids, counts


def normal(text: str) -> str:
    """Composed form in lower case, each character lowered by itself."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def contractions(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join an apostrophe with the English ending after it: 's 't 'm 'd 're 've 'll."""
    mark = np.flatnonzero((flat[starts] == ord("'")) & (ends - starts == 1))
    mark = mark[mark + 1 < len(starts)]
    mark = mark[(starts[mark + 1] == ends[mark])]
    if not len(mark):
        return starts, ends
    one = flat[ends[mark]]
    two = flat[np.minimum(ends[mark] + 1, len(flat) - 1)]
    size = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for a, b in ("re", "ve", "ll"):
        size[(one == ord(a)) & (two == ord(b))] = 2
    starts, ends = starts.copy(), ends.copy()
    ends[mark] += size
    starts[mark + 1] += size
    full = starts < ends
    return starts[full], ends[full]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)
