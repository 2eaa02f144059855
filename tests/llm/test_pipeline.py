"""Stages of the corpus pipeline on documents with repeated, missing or unlabelled fields."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed):
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(2000)], k=80))


def test_one_copy_of_a_repeated_document_stays(spark):
    """Made-up texts: a row stored twice, copies with and without an id, two copies without one, and a blank one."""
    a, b, c, d = map(made_up_text, range(4))
    rows = [(5, a), (5, a), (None, b), (7, b), (6, b), (None, c), (None, c), (8, d), (8, a), (9, " ")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted([(5, a), (6, b), (None, c), (8, d), (9, " ")], key=repr)
    left = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert {a, b, c, d} <= {r.text for r in left}


def test_documents_without_any_language_label_stay(spark):
    """Made-up texts, none of them labelled."""
    rows = [(1, "some words"), (2, "日本語"), (3, None), (4, ""), (5, "12 + 3!"), (None, "x")]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], DOCS)
    found = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text, r.lang) for r in found), key=repr) == [(1, "some words", None), (2, "日本語", None), (None, "x", None)]
