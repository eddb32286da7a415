"""The corpus pipeline on a small corpus with planted cases. All texts are made up."""

import corpus_pipeline
from samples import SCHEMA, odd_documents, prose


def test_each_stage_takes_its_part_away(spark, scratch_dir):
    notice = "All rights reserved by the made-up press of this test, which prints nothing at all."
    texts = [f"{notice}\n{prose(i, 120)}" for i in range(60)] + [prose(5, 120), "!! CLICK %% HERE 99 $$ WIN " * 40]
    texts += [f"!! CLICK %% HERE {i} $$ WIN " * 30 for i in range(30)] + [f"{prose(900, 60)} {prose(901, 40)} {prose(902, 60)}"]
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(i, 0, 0) for i in range(62, 92, 2)]
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, prose(901, 40))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == SCHEMA.names
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(left["quality classifier"]) == {*range(61), 92}
    assert [i for i, t in left["line dedup"].items() if notice in t] == [59]
    assert set(left["near-duplicate removal"]) == {*range(60), 92}
    assert set(left["benchmark decontamination"]) == set(range(60))
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(range(60))


def test_stages_take_odd_rows_and_none(spark, scratch_dir):
    spark.createDataFrame([(1, 1, 0), (9, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(None, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, scratch_dir).columns == docs.columns
            stage(spark, docs, scratch_dir).count()
        assert corpus_pipeline.packed_sequences(spark, docs, scratch_dir).count() >= docs.count()
