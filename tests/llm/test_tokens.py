"""Token counts and packing against the tokenizer library, on texts made up for the tests."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglens.llm import bpe
from loglens.llm.packing import pack_documents, pieces_of, place
from loglens.llm.token_counts import count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["'", "s", "t", "re", "ve", "ll", "é", "A", "1", " ", "-", "!", "Σ", "İ", "<|endoftext|>", "<|", "\n", "́", "日", "😀"]
ODD = [
    "", "  \t", "Don't stop 's're we'll 'll'd x''s", "<|endoftext|>a<|startoftext|> b<|endoftext|><|endoftext|>",
    "½ ² 12345", "ΑΣ ΣΑΣ", "a\x1cb", "aaaaaaa" * 9, "=-" * 300, "a" * 5000 + " b",
]


def texts():
    draw = random.Random(1)
    return ODD + ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 30))) for _ in range(400)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_equal_the_library(library):
    ids, counts = bpe.WordEncoder(PATH).encode(texts())
    for text, own in zip(texts(), np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_every_character_is_parted_as_in_the_library(library):
    # All of the first three planes but surrogates and private use, whatever Unicode version Python has.
    every = [c for c in range(0x30000) if not 0xD800 <= c < 0xF900]
    mixed = [f"a{chr(c)}b {chr(c)} 1{chr(c)}2" for c in every]
    encoder, want = bpe.WordEncoder(PATH), [e.ids for e in library.encode_batch(mixed, add_special_tokens=False)]
    for first in range(0, len(mixed), 10_000):
        ids, counts = encoder.encode(mixed[first:first + 10_000])
        assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == want[first:first + 10_000]
        assert encoder.count(mixed[first:first + 10_000]).tolist() == counts.tolist()


def test_forgetting_words_changes_nothing(monkeypatch):
    whole = bpe.WordEncoder(PATH).count(texts())
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    small = bpe.WordEncoder(PATH)
    assert [small.count([t])[0] for t in texts()] == whole.tolist()


def test_count_tokens(table, library):
    rows = [(i, t) for i, t in enumerate([*texts()[:60], None, ODD[2]])]
    out = {r.doc_id: r for r in count_tokens(table(rows, "doc_id long, text string"), PATH).collect()}
    assert len(out) == len(rows)
    for i, text in rows:
        assert out[i].n_bytes == len((text or "").encode())
        assert out[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids)
    assert count_tokens(table([], "doc_id long, text string"), PATH).count() == 0


def test_pack_documents_keeps_every_token_once(table, library):
    rows = [(i, t) for i, t in enumerate([*texts()[:80], None, "word " * 10_000, ODD[2]])]
    pieces = pack_documents(table(rows, "doc_id long, text string"), PATH, window=256).toPandas()
    for i, text in rows:
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own.token_ids])
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert (own.doc_tokens == len(ids)).all()
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 256
    assert pack_documents(table([], "doc_id long, text string"), PATH).count() == 0


def test_packing_never_copies_all_ids_at_once():
    sizes = [np.full(500, 1000) for _ in range(8)]
    ids = [np.arange(500_000, dtype="<u4") for _ in sizes]
    tracemalloc.start()
    packed = sum(len(b) for frame in pieces_of(list(range(4000)), ids, sizes, 4096) for b in frame["token_ids"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert packed == sum(a.nbytes for a in ids) and peak < packed / 2


def test_crc_of_ids_is_that_of_little_endian_integers(spark, table):
    from pyspark.sql import functions as F

    row = pack_documents(table([(1, "the cat")], "doc_id long, text string"), PATH).select("token_ids", F.crc32("token_ids").alias("c")).first()
    assert row.c == zlib.crc32(np.frombuffer(row.token_ids, "<u4").astype("<u4").tobytes())


@pytest.mark.parametrize("sizes", [[1], [4096, 8192, 5000, 1, 1], [4095, 1, 2, 3], list(range(1, 4000, 13)), [1000] * 50])
def test_place_wastes_little(sizes):
    pieces = place(np.array(sizes), 4096)
    filled = np.bincount(pieces[:, 3], weights=pieces[:, 2]).astype(int)
    assert pieces[:, 2].sum() == sum(sizes)
    padding = sum(4096 - n for n in filled if n & (n - 1))
    assert padding <= len(filled) * 32
