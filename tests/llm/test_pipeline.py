"""The corpus stages one after the other on rows whose ids repeat or are missing."""

import corpus_pipeline
from tests.llm.corpus import SCHEMA


def test_rows_are_judged_one_by_one(spark, tmp_path):
    # Made-up texts; the leak is a benchmark item between other words.
    item = "the quick auditor counted seven purple lanterns beside the frozen harbour before anyone else woke up"
    once, clean, near = (" ".join(f"{name}{i}" for i in range(60)) for name in ("once", "clean", "near"))
    rows = [(1, once), (1, once), (2, f"so {item} then"), (2, clean), (3, near), (4, near + " more"), (None, once), (None, "unnamed")]
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, text, "en", "made up", len(text)) for i, text in rows], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).localCheckpoint()
        assert docs.where("doc_id IS NULL").isEmpty()
    assert docs.schema == spark.createDataFrame([], SCHEMA).schema
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(1, once), (2, clean), (3, near)]
