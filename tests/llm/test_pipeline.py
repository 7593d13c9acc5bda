"""The corpus pipeline from documents to packed sequences; all texts are made up for the tests."""

import random
import tempfile

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, docs, labels, benchmark):
    folder = tempfile.mkdtemp(prefix="loglens-corpus-")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_copies_and_benchmark_items_go_and_clean_documents_stay(spark):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(3, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(draw.choice(vocabulary) for _ in range(n))

    texts = {i: prose(80) for i in range(12)}
    question = prose(30)
    texts[20] = texts[3] + " " + prose(3)
    texts[21] = f"{prose(20)}\n{question}\n{prose(20)}"
    docs = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(30, None, None, None, None), (31, "", "en", None, 0)]
    folder = write_tables(spark, docs, [(i, 1, 0) for i in range(6)], [(1, question)])
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} - {30, 31} == set(range(12))


def test_stages_of_an_empty_table(spark):
    folder = write_tables(spark, [], [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and found.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == 0
