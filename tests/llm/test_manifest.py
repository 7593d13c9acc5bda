"""The dataset manifest on small tables made up for the tests."""

import hashlib

from loglens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_leaf_of_a_lone_document_is_the_root(spark, table):
    row = manifest.verify(table([(7, None, "en", None, "né")], SCHEMA)).collect()[0]
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("1:7-2:en-3:né")
    assert row.proof_sha256 == sha("") and row.verified


def test_proofs_of_every_document_lead_to_one_root(spark, table):
    # 600 documents in one source make three levels; two sources are small, one of them null.
    rows = [(i, "big", "en", 1, f"text {i}") for i in range(600)] + [(i, None, None, None, None) for i in range(1000, 1017)] + [(2000, "", "", 0, "")]
    docs = table(rows, SCHEMA)
    found = manifest.verify(docs).collect()
    assert len(found) == len(rows) and all(r.verified for r in found)
    assert len({r.root for r in found}) == 1 and len({r.subroot for r in found}) == 3
    changed = docs.selectExpr("*", "if(doc_id % 100 = 7, concat(text, '!'), text) as copy")
    assert {r.doc_id for r in manifest.verify(changed, received={"text": "copy"}).where("not verified").collect()} == set(range(7, 600, 100))


def test_order_of_rows_and_partitions_plays_no_part(spark, table):
    rows = [(i % 50, "s", "en", 1, f"text {i % 75}") for i in range(300)]
    one = manifest.verify(table(rows, SCHEMA).coalesce(1)).select("root").distinct().collect()
    other = manifest.verify(table(rows[::-1], SCHEMA).repartition(7)).select("root").distinct().collect()
    assert one == other and len(one) == 1


def test_no_documents(spark, table):
    assert manifest.verify(table([], SCHEMA)).collect() == []
