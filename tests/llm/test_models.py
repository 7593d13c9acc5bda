"""Classifiers by held-out accuracy, and searches against brute force; all texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import tempfile
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import archive, decontamination, language, resampling, toxicity

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SYLLABLES = {"en": ["the", "ing", "and", "er", "on"], "de": ["sch", "ung", "die", "keit", "ü"], "fr": ["eau", "que", "tion", "é", "oi"]}


def prose(draw, lang, words=40):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 3))) for _ in range(words))


def test_language_of_held_out_texts(spark, table):
    draw = random.Random(1)
    rows = [(i, prose(draw, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    odd = [(900, None, "en"), (901, "", "en"), (902, "12 !?", None), (903, "x" * 300, None), (904, prose(draw, "de", 1), None)]
    docs = table(rows + odd, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 4 = 0"), PIECES)
    found = {r.doc_id: r for r in language.identify(docs, model, PIECES).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i % 4)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = table([], "doc_id long, text string, lang string")
    assert language.train(empty, PIECES).languages == []
    assert language.identify(docs, language.train(empty, PIECES), PIECES).where("lang_pred <> 'und'").count() == 0


def test_forward_sums_all_segmentations():
    pieces = language.Pieces.load(PIECES)
    long = np.array([ord(c) for c in "information"], "<u4")
    assert pieces.find(language.ragged.span_hashes(long, np.array([0]), np.array([len(long)])))[0] >= 0
    chance = np.random.default_rng(0).random((len(pieces), 2)) / 100
    scores = language.WordScores(pieces, chance)

    def total(text, lang):
        """All ways to cut the text, by recursion."""
        if not text:
            return 1.0
        out = 0.0
        for n in range(1, len(text) + 1):
            codes = np.array([ord(c) for c in text[:n]], "<u4")
            at = pieces.find(language.ragged.span_hashes(codes, np.array([0]), np.array([n])))[0]
            if at >= 0 or n == 1:
                out += chance[at if at >= 0 else len(pieces) - 1, lang] * total(text[n:], lang)
        return out

    for word in ("the", "thinking", "überall", "ж", "information"):
        assert np.allclose(scores.score([word])[0][0], [np.log(total("▁" + word, k)) for k in (0, 1)])


def test_long_words_and_marks_are_scored_whole():
    pieces = language.Pieces.load(PIECES)
    chance = np.random.default_rng(1).random((len(pieces), 2)) / 100
    word = "information" * 40
    ids = next(language.lattices(pieces, np.array([ord(c) for c in word], "<u4"), np.array([0]), np.array([len(word)])))[1]
    # Plain sums in exact fractions, from the end of the word.
    for lang in (0, 1):
        rest = [Fraction(0)] * (len(word) + 1) + [Fraction(1)]
        for begin in range(len(word), -1, -1):
            found = [(size, ids[begin + size, size, 0]) for size in range(1, pieces.longest + 1) if begin + size < len(rest)]
            rest[begin] = sum(Fraction(chance[at, lang]) * rest[begin + size] for size, at in found if at >= 0)
        total = math.log(rest[0].numerator) - math.log(rest[0].denominator)
        assert np.isclose(language.WordScores(pieces, chance).score([word])[0][0, lang], total)
    totals = np.zeros((len(pieces), 2))
    language.expected_counts(ids, chance, np.ones((1, 2)), totals)
    lengths = np.zeros(len(pieces))
    for size in range(1, pieces.longest + 1):
        lengths[ids[:, size][ids[:, size] >= 0]] = size
    assert np.allclose(lengths @ totals, len(word) + 1)  # the expected pieces cover the word and its beginning
    assert language.WordScores(pieces, chance).score(["हिन्दी भाषा", "\u0301 \u0302"])[1].tolist() == [2, 0]


def test_toxicity_of_held_out_texts(table):
    draw = random.Random(2)
    rows = []
    for i in range(240):
        text = prose(draw, "en").split()
        if i % 4 == 0:
            text.insert(draw.randrange(len(text)), draw.choice(["grumblefoot", "Grumblefoots", "zorkwit"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = table([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (902, "grumblefoot " * 5000)], "doc_id long, text string")
    labels = table([(i, y) for i, _, y in rows if i % 3] + [(1, 0), (999, 1), (5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((found[i] >= toxicity.TOXIC_SCORE) == bool(y) for i, _, y in rows if i % 3 == 0)
    assert found[900] == found[901] < toxicity.TOXIC_SCORE < found[902]
    clean = toxicity.score(docs, toxicity.train(docs, labels.where("toxic = 0")))
    assert clean.where("score >= 0.3").count() == 0 and toxicity.score(docs.limit(0), toxicity.train(docs, labels.limit(0))).count() == 0


def test_benchmark_items_are_found_whole_and_nowhere_else(table):
    draw = random.Random(4)
    items = [(i, prose(draw, draw.choice(list(SYLLABLES)), draw.randint(12, 70)) + draw.choice(["? ", ". ", " "]) + prose(draw, "en", 6)) for i in range(60)]
    items += [(70, None), (71, " "), (72, items[3][1])]
    docs, expected = [(500, None), (501, "")], set()
    for i in range(80):
        text = prose(draw, draw.choice(list(SYLLABLES)), draw.choice([10, 100, 900])).split()
        if i % 2:
            item, passage = items[draw.randrange(60)]
            at = draw.randrange(len(text))
            half = i % 10 == 1
            text[at:at] = passage.split()[: 8 if half else None]
            if not half:
                expected |= {(i, item)} | ({(i, 72)} if item == 3 else set())
        docs.append((i, " ".join(text)))
    found = decontamination.find_items(table(docs, "doc_id long, text string"), table(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert decontamination.find_items(table(docs, "doc_id long, text string"), table([], "item_id long, text string")).count() == 0


def test_long_items_are_found_wherever_they_stand(table):
    draw = random.Random(8)
    items = [(i, prose(draw, "en", words) + "? " + prose(draw, "en", 6)) for i, words in enumerate([100, 129, 200, 300, 400, 1000])]
    docs = [(100 * i + at, f"{prose(draw, 'en', at + 1)} {item} {prose(draw, 'en', 80)}") for i, item in items for at in (0, 31, 63, 90)]
    docs += [(1000 + i, " ".join(item.split()[:64])) for i, item in items]
    found = decontamination.find_items(table(docs, "doc_id long, text string"), table(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i // 100) for i, _ in docs if i < 1000}


def test_more_items_than_one_index_holds(table, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 4)
    draw = random.Random(5)
    items = [(i, prose(draw, "en", 20)) for i in range(11)]
    found = decontamination.find_items(table(items, "doc_id long, text string"), table(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(11)}


def test_scores_do_not_depend_on_the_number_of_indexes(table, monkeypatch):
    draw = random.Random(9)
    items = [(i, prose(draw, "en", draw.randint(10, 90))) for i in range(30)]
    docs = table([(i, " ".join(text.split()[1:])) for i, text in items], "doc_id long, text string")
    scores = []
    for size in (4096, 4):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        found = decontamination.find_items(docs, table(items, "item_id long, text string"), least_overlap=0.5).collect()
        scores.append({(r.doc_id, r.item_id): round(r.score, 9) for r in found})
    assert scores[0] == scores[1] and len(scores[0]) >= 30 and min(scores[0].values()) < 1


def test_resampling_prefers_the_target(table):
    draw = random.Random(6)
    rows = [(i, prose(draw, "en" if i % 2 else "de")) for i in range(200)] + [(900, None), (901, "")]
    docs = table(rows, "doc_id long, text string")
    found = resampling.resample(docs, docs.where("doc_id < 60 and doc_id % 2 = 1"), keep_share=0.4)
    assert found.count() == 202 and found.where("selected").count() == round(202 * 0.4)
    assert found.where("selected and doc_id < 900 and doc_id % 2 = 0").count() == 0
    assert resampling.resample(docs.limit(0), docs).count() == 0


def test_largest_is_exact_with_ties(spark):
    draw = random.Random(7)
    rows = [(i, float(draw.choice([0, 0, 1, 2, 1e6, draw.random()]))) for i in range(500)]
    for k in (0, 1, 77, 250, 499, 500):
        best = {i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:k]}
        found = resampling.largest(spark.createDataFrame(rows, "i long, x double"), "x", k, "i")
        assert {r.i for r in found.where("selected").collect()} == best and found.count() == 500


def test_archive_gives_back_every_page(spark, table):
    pages = [(i, f"http://x/{i}", "<p>" + "é" * (60 if i % 3 else 20) + str(i % 4)) for i in range(40)] + [(90, None, None), (91, "a\r\nb", ""), (7, "http://x/7", "<p>" + "é" * 60 + "3")]
    folder = tempfile.mkdtemp() + "/archive"
    archive.write_archive(table(pages, "page_id long, url string, html string"), folder)
    found = archive.read_archive(spark, folder)
    rows = found.collect()
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in rows) == sorted((i, html or "") for i, _, html in pages)
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    for r in rows:
        payload = bytes(r.payload)
        assert r.payload_digest == hashlib.sha256(payload).hexdigest() and r.payload_bytes == len(payload)
        revisit = len(payload) >= 100 and first[payload.decode()] != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", first[payload.decode()]) if revisit else ("response", None))
        assert f"Content-Length: {0 if revisit else len(payload)}\r\n".encode() in bytes(r.header) and bytes(r.header).endswith(b"\r\n\r\n")
        names = {line.split(":")[0] for line in bytes(r.header).decode().split("\r\n")[1:-2]}
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= names and revisit == ("WARC-Profile" in names)
    archive.export_warc(found, folder + "/warc")
    data = b"".join(r.content for r in spark.read.format("binaryFile").load(folder + "/warc/part-*").collect())
    # Whoever reads the files by their headers alone meets every record in turn.
    at = n = 0
    while at < len(data):
        header, end = data[at:].split(b"\r\n\r\n")[0], data.index(b"\r\n\r\n", at) + 4
        assert header.startswith(b"WARC/1.1\r\n")
        at = end + int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4
        assert data[at - 4:at] == b"\r\n\r\n"
        n += 1
    assert n == len(pages)


def test_archive_keeps_every_payload_of_a_repeated_id(spark, table):
    shared, own = "<p>" + "a" * 200, "<p>" + "b" * 200
    pages = [(1, "u", shared), (2, "u", shared), (2, "u", own)]
    folder = tempfile.mkdtemp() + "/archive"
    archive.write_archive(table(pages, "page_id long, url string, html string"), folder)
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in archive.read_archive(spark, folder).collect()) == [(1, shared), (2, shared), (2, own)]
    without = tempfile.mkdtemp() + "/archive"
    spark.read.parquet(f"{folder}/headers").write.parquet(f"{without}/headers")
    spark.read.parquet(f"{folder}/payloads").limit(1).write.parquet(f"{without}/payloads")
    with pytest.raises(Exception, match="missing payload"):
        archive.read_archive(spark, without).collect()


def test_archive_of_no_pages(spark, table):
    folder = tempfile.mkdtemp() + "/archive"
    archive.write_archive(table([], "page_id long, url string, html string"), folder)
    assert archive.read_archive(spark, folder).select(F.count("*")).first()[0] == 0
