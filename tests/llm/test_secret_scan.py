"""The secret scan against Python's regular expressions; all secrets are made up for the tests."""

import base64
import random
import re

import pytest

from loglens.llm import secret_scan

SCHEMA = "doc_id long, text string"
FORMS = [
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 8),
    (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
]


def drawn(draw, n, alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"):
    return "".join(draw.choice(alphabet) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    words = "configuration internationalization connection_timeout_seconds retry-policy-default measurement environment department"
    docs = spark.createDataFrame([(i, words) for i in range(50)], SCHEMA)
    return secret_scan.train(secret_scan.labelled_strings(docs))


def test_known_forms_equal_regular_expressions(spark, table, model):
    draw = random.Random(5)
    parts = ["token=", "Secret : ", "password = \"", "api_key", "APIKEY:'", "AKIA", "\n", "é😀 ", "secret: secret=", "ab.c", " ", "x"]
    texts = ["".join(draw.choice([*parts, drawn(draw, 9), drawn(draw, 14, "ABCXYZ059"), drawn(draw, 33, "0123456789abcdef")]) for _ in range(40)) for _ in range(200)]
    found = secret_scan.find_secrets(table(list(enumerate(texts)), SCHEMA), model).collect()
    assert len(found) == len(texts)
    for row in found:
        want = sorted((m.start(), k, m.end()) for k, (form, holds) in enumerate(FORMS) for m in form.finditer(texts[row.doc_id]) if holds(m))
        assert [tuple(s) for s in row.spans if s.kind < 3] == want


def test_random_strings_are_found_and_words_are_not(spark, table, model):
    draw = random.Random(6)
    secrets = [base64.b64encode(draw.randbytes(24)).decode() for _ in range(200)]
    found = secret_scan.find_secrets(table([(i, f"see {s} there") for i, s in enumerate(secrets)], SCHEMA), model).collect()
    assert sum([tuple(x) for x in r.spans] == [(4, 3, 36)] for r in found) >= 198
    plain = ["internationalization_of_measurement", "connection_timeout_configuration", "department-environment-policy", "1234567"]
    assert all(r.spans == [] for r in secret_scan.find_secrets(table(list(enumerate(plain)), SCHEMA), model).collect())


def test_odd_texts(spark, table, model):
    many = "token=abcdefgh1 " * 3000
    rows = [(1, None), (2, ""), (2, ""), (None, "token=abcdefgh"), (3, many)]
    found = secret_scan.find_secrets(table(rows, SCHEMA), model).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in found) == [(0, 1), (1, 0), (2, 0), (2, 0), (3, 3000)]
    spans = next(r.spans for r in found if r.doc_id == 3)
    assert [tuple(s) for s in spans] == [(16 * i, 0, 16 * i + 15) for i in range(3000)]
    assert secret_scan.find_secrets(table([], SCHEMA), model).collect() == []


def test_a_model_without_samples_finds_nothing_random(spark, table):
    model = secret_scan.train(spark.createDataFrame([], "sample string, random boolean"))
    assert set(model) == {0.0}
    assert secret_scan.find_secrets(table([(1, "Zm9vYmFyMTIzNDU2Nzg5MGFiY2RlZg==")], SCHEMA), model).collect()[0].spans == []
