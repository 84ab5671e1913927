"""The whole pipeline on the smallest tables."""

import corpus_pipeline
from vigil.sources.tables import read_table


def test_stages_hand_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        ids = {r["doc_id"] for r in docs.collect()}
        assert docs.columns == columns, name
        assert ids and ids <= before, name
        before = ids
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {p["doc_id"] for p in pieces} == before
