"""The corpus stages on rows whose doc_id is null or repeated."""

import corpus_pipeline


def test_rows_are_judged_one_by_one(spark, tmp_path, monkeypatch):
    # Made-up texts; "vile" stands in for toxic words.
    def text(seed):
        return " ".join(f"w{chr(97 + (seed * 7 + k * k) % 26)}{chr(97 + (seed + k * seed) % 26)}{chr(97 + k % 26)}" for k in range(60))

    rows = [
        (5, text(1)), (3, text(1)), (None, text(1)),  # 3 is kept
        (7, text(2)), (7, text(2)),  # delivered twice
        (8, text(3)), (8, text(1)), (8, text(4) + " vile"),  # one id, three texts
        (None, text(5)), (None, text(6) + " vile"), (None, text(5)),
    ]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "toxicity", lambda docs, labels: docs.selectExpr("*", "text like '%vile' as toxic"))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_copies):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang"]
    want = {(3, text(1)), (7, text(2)), (8, text(3)), (None, text(5))}
    got = [(r.doc_id, r.text) for r in docs.collect()]
    assert len(got) == 4 and set(got) == want
    again = docs.unionByName(docs)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, again, str(tmp_path)).collect()]
    assert len(got) == 4 and set(got) == want


def test_rows_of_files_have_ids_of_their_own(spark, tmp_path):
    spark.range(50).selectExpr("id % 3 AS doc_id", "'same' AS text").repartition(4).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    first, again = (sorted(map(tuple, corpus_pipeline.numbered(docs, f"{tmp_path}/{n}").collect())) for n in "ab")
    assert first == again and len({r[2] for r in first}) == 50
    repeated = corpus_pipeline.numbered(docs.crossJoin(spark.range(2)), f"{tmp_path}/c")
    assert repeated.select(corpus_pipeline.ROW).distinct().count() == 100
