"""Stages of the corpus pipeline on documents without ids."""

import corpus_pipeline

ITEM = "which of the seven rivers of the old province reaches the sea without crossing a border"


def test_documents_without_ids_are_judged_like_others(spark, tmp_path):
    # Made-up documents: a clean one, one with two copies, and one that holds the benchmark item.
    clean = "the ferry leaves at noon and returns before dark unless the wind turns north"
    copied = "bread rises slowly in a cold kitchen so begin the dough on the evening before"
    held = f"Question nine of the quiz was: {ITEM}? Nobody knew."
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, clean), (None, copied), (7, copied), (None, copied), (None, held)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(held, None), (copied, 7), (clean, None)]
    left = corpus_pipeline.drop_contaminated(spark, kept, str(tmp_path))
    assert sorted((r["text"], r["doc_id"]) for r in left.collect()) == [(copied, 7), (clean, None)]
