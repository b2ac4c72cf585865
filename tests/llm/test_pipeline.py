"""The pipeline over documents made up for this test, stage by stage and as a whole."""

import corpus_pipeline
from tests.llm.tables import write_documents

CLEAN = " ".join(f"clean{k}" for k in range(80))
PASSAGE = " ".join(f"bench{k}" for k in range(30))


def test_each_stage_takes_effect(spark, scratch):
    texts = {1: CLEAN, 2: CLEAN + " end", 3: "short", 4: f"{PASSAGE} and a few more words around the passage here", 5: None,
             6: " ".join(f"mail{k}" for k in range(40)) + " to jo@mail.example.com"}
    folder = write_documents(spark, scratch, texts)
    spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 4, 6], [1, 4, 6], [1, 6], [1, 6]]
    assert [r.text.split()[-1] for r in docs.collect() if r.doc_id == 6] == ["[email]"]
    packed = [part for row in corpus_pipeline.run(spark, folder).collect() for part in row.parts]
    assert sorted(part.doc_id for part in packed) == [1, 6] and CLEAN in [part.text for part in packed]
