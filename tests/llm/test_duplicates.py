"""Duplicate finders against brute-force versions; all texts and vectors are made up for the tests."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import line_dedup, near_duplicates
from loglens.llm.embeddings import near_duplicates as near_vectors
from loglens.llm.graph import connected_components
from loglens.llm.line_dedup import remove_repeated_lines
from loglens.llm.near_duplicates import near_duplicates as near_texts


def components(nodes, links):
    """Smallest node reachable from each node."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            if lowest[a] != low or lowest[b] != low:
                lowest[a] = lowest[b] = low
                changed = True
    return lowest


@pytest.mark.parametrize("links", [[(i, i + 1) for i in range(40)], [(0, i) for i in range(30)], [(5, 3), (3, 5), (9, 9), (7, 2), (2, 5), (20, 11)]])
def test_connected_components(spark, links):
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert found == {n: c for n, c in components(linked, [x for x in links if x[0] != x[1]]).items()}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def similar_texts():
    """Families of copies with single words changed, in chains, and odd texts."""
    draw = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two", "one\ttwo ", "é È", "é è"]
    for _ in range(12):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([8, 60, 200]))]
        for _ in range(draw.randint(1, 25)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = f"x{draw.randint(0, 9999)}"
            texts.append(" ".join(copy))
            base = copy if draw.random() < 0.4 else base
    return texts


@pytest.mark.parametrize("open_pairs, long_list, tile", [(near_duplicates.OPEN_PAIRS, near_duplicates.LONG_LIST, near_duplicates.TILE), (0, 64, 512), (10**6, 2, 3)])
def test_near_texts_equal_brute_force(table, monkeypatch, open_pairs, long_list, tile):
    monkeypatch.setattr(near_duplicates, "OPEN_PAIRS", open_pairs)
    monkeypatch.setattr(near_duplicates, "LONG_LIST", long_list)
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    rows = [(i * 7 % 1009, t) for i, t in enumerate(similar_texts())]
    sets = {i: shingles(t, 4) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    lowest = components(sets, links)
    found = near_texts(table(rows, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), lowest[i], lowest[i] == i) for i, s in sets.items()}


def test_near_texts_with_repeated_rows_and_none(table):
    twice = near_texts(table([(2, "a b c d e f"), (2, "a b c d e f"), (3, "a b c d e f"), (None, "x")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in twice) == [(0, 0, True), (2, 2, True), (2, 2, True), (3, 2, False)]
    assert near_texts(table([], "doc_id long, text string")).count() == 0


def test_near_vectors_equal_brute_force(table):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 40))
    vectors = [(centres[i % 6] + draw.normal(size=40) * draw.choice([0.05, 0.13, 0.5])).tolist() for i in range(150)]
    rows = [(i, v, None if i % 17 == 0 else i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 40, 1), (902, [float("nan")] * 40, 1), (903, [None] * 40, 1), (904, [1.0], 1), (905, [float("inf")] + [1.0] * 39, 1)]
    found = {r.vec_id: r for r in near_vectors(table(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:150] if label is not None}
    links = [(a, b) for a in unit for b in unit if a < b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    assert len(links) > 100
    lowest = components([r[0] for r in rows], links)
    for i, _, _ in rows:
        assert (found[i].n_links, found[i].component_id) == (sum(i in x for x in links), lowest[i]), i
    assert near_vectors(table([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_vectors_of_every_length_are_compared(table):
    draw = np.random.default_rng(6)
    rows = []
    for width, n in ((8, 60), (5, 40), (30, 6), (2000, 1)):
        centres = draw.normal(size=(3, width))
        rows += [(len(rows) + i, (centres[i % 3] * (i + 1) + 1e-4 * draw.normal(size=width)).tolist(), 1) for i in range(n)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98]
    lowest = components(unit, links)
    assert found == {i: (sum(i in x for x in links), lowest[i]) for i in unit}


def test_pairs_next_to_the_threshold_are_told_apart(table):
    rows, expected = [], {}
    for i, ulps in enumerate([-40, -8, -4, 4, 8, 40]):
        cosine = 0.98 + ulps * 2.0**-53
        pair = [[3.0, 0.0], [7 * cosine, 7 * (1 - cosine * cosine) ** 0.5]]
        b, c = (Fraction(x) for x in pair[1])
        assert (b * b / (b * b + c * c) >= Fraction(0.98) ** 2) == (ulps > 0)
        rows += [(2 * i + k, v, i) for k, v in enumerate(pair)]
        expected |= {2 * i: int(ulps > 0), 2 * i + 1: int(ulps > 0)}
    found = near_vectors(table(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in found} == expected


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(draw, line, edits):
    for _ in range(edits):
        at = draw.randrange(len(line))
        line = draw.choice([line[:at] + line[at + 1 :], line[:at] + "Z" + line[at:], line[:at] + "Z" + line[at + 1 :]])
    return line


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_repeated_lines_equal_brute_force(table, edits):
    draw = random.Random(edits)
    lines = ["".join(draw.choice("abc é") for _ in range(draw.randint(12, 24))) for _ in range(25)]
    docs = [(i, "\n".join(edited(draw, draw.choice(lines), draw.randint(0, 4)) for _ in range(draw.randint(0, 5)))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "short\nshort"), (103, lines[0] + "\n" + lines[0] + "\nshort")]
    seen, expected = [], {}
    for i, text in docs:
        gone = []
        for number, line in enumerate((text or "").split("\n")):
            if len(line) >= 12:
                if any(distance(line, s) <= edits for s in seen):
                    gone.append(number)
                seen.append(line)
        expected[i] = gone
    found = {r.doc_id: r for r in remove_repeated_lines(table(docs, "doc_id long, text string"), edits, least_characters=12).collect()}
    assert {i: r.removed_lines for i, r in found.items()} == expected
    for i, text in docs:
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in expected[i])
        assert found[i].text == kept
    assert found[0].id == "x"


def test_short_lines_repeat_only_by_the_same_text(table):
    lines = ["All rights reserved.", "", "Contents", "  }", "Read  more", "版权所有不得转载", "目录"]
    docs = [(1, "\n".join(lines)), (2, "\n".join(lines)), (3, "All rights reserved!\nRead more\nAll rights reserved!")]
    found = remove_repeated_lines(table(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {1: [], 2: [0, 4, 5], 3: [2]}


def test_crowded_segments_lose_no_line(table, monkeypatch):
    draw = random.Random(5)
    form = "Order {} of the customer has left our house in {} today"
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 8))) for _ in range(5)]
    lines = [edited(draw, form.format(draw.choice(words), draw.choice(words)), draw.randint(0, 3)) for _ in range(120)]
    docs = table(list(enumerate(lines)), "doc_id long, text string")
    monkeypatch.setattr(line_dedup, "CROWD", 1 << 40)
    plain = {r.doc_id for r in remove_repeated_lines(docs).where("size(removed_lines) > 0").collect()}
    monkeypatch.setattr(line_dedup, "CROWD", 2)
    crowded = {r.doc_id for r in remove_repeated_lines(docs).where("size(removed_lines) > 0").collect()}
    assert crowded == plain == {i for i, line in enumerate(lines) if any(distance(line, other) <= 2 for other in lines[:i])}
    assert 20 < len(plain) < 120


def test_crowded_lines_of_few_words_and_other_scripts_are_found(table, monkeypatch):
    draw = random.Random(8)
    forms = ["本网站的全部内容受著作权法保护未经许可不得转载或者复制使用请注意{}谢谢大家的理解与支持", "=-=-=-=-=-=-=-=-{}-=-=-=-=-=-=-=-=-=-=-=-=-=", "a" * 20 + "{}" + "b" * 25]
    lines = [edited(draw, draw.choice(forms).format("".join(draw.choice("中x=") for _ in range(4))), draw.randint(0, 2)) for _ in range(90)]
    monkeypatch.setattr(line_dedup, "CROWD", 2)
    found = remove_repeated_lines(table(list(enumerate(lines)), "doc_id long, text string"), least_characters=30)
    near = {i for i, line in enumerate(lines) if any(distance(line, other) <= 2 for other in lines[:i])}
    assert {r.doc_id for r in found.where("size(removed_lines) > 0").collect()} == near and 10 < len(near) < 90


def test_repeated_lines_run_no_python(table):
    import contextlib
    import io

    said = io.StringIO()
    with contextlib.redirect_stdout(said):
        remove_repeated_lines(table([(1, "a" * 50), (2, "a" * 50)], "doc_id long, text string")).explain()
    assert "Python" not in said.getvalue() and "Arrow" not in said.getvalue()
    empty = remove_repeated_lines(table([], "doc_id long, text string"))
    assert empty.select(F.count("*")).first()[0] == 0
