"""The corpus pipeline goes on where a stopped run left off."""

import uuid

import pytest

import corpus_pipeline


def test_a_stopped_run_goes_on_with_the_stage_it_lost(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    calls = []

    def keep(spark, docs, tables_dir):
        calls.append("keep")
        return docs.where("text is not null")

    def fail_once(spark, docs, tables_dir):
        calls.append("fail once")
        if calls.count("fail once") == 1:
            raise InterruptedError("made up for the test")
        return docs.where("doc_id > 1")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first stage", keep), ("second stage", fail_once)])
    work = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), work)
    assert [tuple(r) for r in corpus_pipeline.run(spark, str(tmp_path), work).collect()] == [(2, "b")]
    assert calls == ["keep", "fail once", "fail once"]
