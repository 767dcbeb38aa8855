"""Stages on documents made up for the test, with missing and repeated ids."""

import corpus_pipeline


def test_near_copies_with_missing_and_repeated_ids(spark):
    def text(name, changed=""):
        return " ".join([f"{name}{i}" for i in range(80)] + [changed])

    rows = [(None, text("a")), (None, text("b")), (None, text("b", "end")), (7, text("c")), (7, text("d")),
            (9, text("e")), (3, text("e", "end")), (None, text("e", "other")), (5, text("f")), (5, text("f"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text[0]) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, "a"), (None, "b"), (7, "c"), (7, "d"), (3, "e"), (5, "f")], key=str)
