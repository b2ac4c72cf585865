"""Language identification on held-out texts, and texts that no language explains."""

from matchflow.llm import language
from tests.llm.tables import write_documents


def test_held_out_accuracy(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang")
    rows = language.language_of_documents(spark, f"{data_root}/sf0.1").join(documents, "doc_id").filter("held_out").collect()
    assert len(rows) > 3000 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark, scratch):
    texts = {k: f"the cat and the dog went to town number {k}" for k in range(20)} | {20: None, 21: "", 22: "12 34 !?", 23: "the " * 50_000, 24: "½ ² ① Ⅷ"}
    folder = write_documents(spark, scratch, texts)
    rows = {r.doc_id: r for r in language.language_of_documents(spark, folder).collect()}
    assert {k for k, r in rows.items() if r.lang_pred == "und" and r.score == 0} == {20, 21, 22, 24}
    assert rows[3].lang_pred == "en" and not rows[5].rejected


def test_texts_far_from_every_centroid_are_rejected(spark):
    labelled = spark.createDataFrame([(k, f"the cat and the dog went to town number {k}", "en") for k in range(20)], "key int, text string, lang string")
    other = spark.createDataFrame([("жжж щщщ",), ("the dog and the cat went to town",)], "text string")
    found = [r.found for r in other.select(language.identified(other["text"], language.fit(labelled)).alias("found")).collect()]
    assert found[0].rejected and found[1].score > 10 * found[0].score


def test_nothing_to_learn_from(spark, scratch):
    spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    assert {r.lang_pred for r in language.language_of_documents(spark, scratch).collect()} == {"und"}
