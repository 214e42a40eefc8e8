"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_quality_stage_judges_rows_without_an_id_of_their_own(spark, tmp_path):
    clean = " ".join(f"word{i}" for i in range(40))
    rows = [(None, clean), (1, clean), (1, "too short"), (2, "too short")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.quality_rules(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, clean, "en", "web", len(clean)), (None, clean, "en", "web", len(clean))]
