"""Tests that each corpus pipeline stage transforms the output of the previous stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from stayrisk.llm.corpus import DOCUMENT_COLUMNS, load
from tests.helpers import column
from tests.llm.helpers import jaccard_components, shingles


def test_pipeline_end_to_end(spark, data_dir, tmp_path, monkeypatch):
    input_dir = str(Path(data_dir).with_name("sf0.01"))
    monkeypatch.setattr(
        corpus_pipeline, "fresh_folder", lambda spark, purpose: str(tmp_path)
    )
    pieces_pdf = corpus_pipeline.run(spark, input_dir).toPandas()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)).toPandas()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        tuple(pdf.columns) == DOCUMENT_COLUMNS and pdf.doc_id.is_unique
        for pdf in stage_outputs
    )
    filtered, deduplicated, pseudonymized, sampled = (
        pdf.set_index("doc_id").sort_index() for pdf in stage_outputs
    )

    labels_pdf = load(spark, input_dir, "labels").toPandas()
    assert (labels_pdf.doc_id.isin(filtered.index) == labels_pdf.quality).mean() > 0.985
    components = jaccard_components(
        {doc_id: shingles(text, 5) for doc_id, text in filtered.text.items()}, 80
    )
    assert deduplicated.equals(filtered.loc[sorted(set(components.values()))]) and len(
        deduplicated
    ) < len(filtered)
    assert pseudonymized.index.equals(
        deduplicated.index
    ) and pseudonymized.n_chars.equals(pseudonymized.text.str.len())
    assert (
        deduplicated.text.str.contains("example.com").any()
        and not pseudonymized.text.str.contains("example.com").any()
    )
    assert sampled.equals(pseudonymized.loc[sampled.index])
    assert sampled.n_chars.sum() / pseudonymized.n_chars.sum() == pytest.approx(
        0.5, abs=0.08
    )
    assert sorted(set(pieces_pdf.doc_id)) == sampled.index.tolist()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, data_dir, odd_documents, name, stage):
    result_df = stage(spark, odd_documents, data_dir)
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert (
        set() < set(column(result_df, "doc_id")) <= set(column(odd_documents, "doc_id"))
    )


def test_empty_corpus_produces_empty_output(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        load(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
