"""The toxicity classifier, on held-out texts."""

from pyspark.sql import functions as F

from quakelens.llm import toxicity
from quakelens.llm.samples import fold


def test_held_out_toxic_texts_are_found_and_others_left_alone(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where("toxic in (0, 1)")
    held_out = labels.where(fold("doc_id", 3) == 1)
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(held_out, "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.8 * (counts[1, 1] + counts[1, 0])
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_odd_rows_get_a_score(spark):
    # Made-up texts; the extra column has a name that the classifier uses itself.
    rows = [(i, "you utter fool" if i % 2 else "a calm day at sea", i % 2) for i in range(40)]
    docs = spark.createDataFrame([*rows, (50, None, 0), (51, "", 1), (None, "fool " * 50_000, 1)],
                                 "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(50, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in
              docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[50] == scores[51]
    assert scores[1] > 0.7 > 0.3 > scores[0] and scores[None] > 0.5


def test_without_labels_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score("text") == model.score(None) == 0.5
