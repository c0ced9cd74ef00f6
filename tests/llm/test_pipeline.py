from __future__ import annotations

import os

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = start = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.dtypes == start.dtypes
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.7 * counts[0]
    assert docs.where("n_chars <> char_length(text)").count() == 0
    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_rows_with_null_or_repeated_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    prose = ["Rivers carry sand from the hills to the sea each spring", "Bakers rise early to heat their ovens before the town wakes"]
    rows = [(1, prose[0]), (1, prose[1]), (2, prose[1]), (None, prose[0]), (None, "Only this row tells of the old clock in the tower"), (3, prose[0])]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    texts = sorted({text for _, text in rows})
    for stage in (corpus_pipeline.drop_equal, corpus_pipeline.drop_similar):
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes
        assert sorted(r.text for r in kept.collect()) == texts
    mixed = corpus_pipeline.mix(spark, docs.where("doc_id IS NULL"), folder).collect()
    assert mixed and all(r.doc_id is None for r in mixed)
