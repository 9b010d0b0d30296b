"""End-to-end tests of the pipeline stages on the sample corpus with injected edge cases."""

import shutil

import pandas as pd
import pytest

import corpus_pipeline
from tableprep.sources.workspace import Workspace
from tests.llm.corpus import documents
from tests.support import source


def test_injected_rows_are_dropped_at_expected_stage_and_rerun_resumes(
    spark, data_dir, tmp_path
):
    docs = source(data_dir, "documents")
    labelled = docs.merge(source(data_dir, "labels")).drop_duplicates(
        "text", keep=False
    )
    clean = labelled.query("toxic == 0 and quality == 1 and n_chars > 3000").iloc[0]
    toxic = labelled.query("toxic == 1 and lang == 'en' and n_chars > 1000").iloc[0]
    # Synthetic variants of texts from the sample corpus.
    injected = {
        5001: toxic.text.replace("o", "0"),
        5002: None,
        5003: "12 + 30",
        5004: clean.text.upper(),
        5005: clean.text,
        5006: clean.text + " and so on",
    }
    injected_docs = pd.DataFrame(
        {"doc_id": list(injected), "text": list(injected.values())}
    )
    input_docs = pd.concat(
        [docs, injected_docs, docs[docs.doc_id == clean.doc_id]]
    ).assign(score=1, kept=2)
    input_docs.to_parquet(tmp_path / "documents.parquet", index=False)
    shutil.copy(f"{data_dir}/labels.parquet", tmp_path)

    workspace = Workspace(spark, str(tmp_path / "out"))
    encoded = corpus_pipeline.run(spark, str(tmp_path), workspace.root).toPandas()
    *stage_outputs, _ = (
        workspace.table(name).read().toPandas() for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        list(output.columns) == list(input_docs.columns) for output in stage_outputs
    )
    safe_ids, identified_ids, deduped_ids, mixed_ids = (
        set(output.doc_id) for output in stage_outputs
    )
    assert set(injected) - safe_ids == {5001}
    assert {5002, 5003} <= safe_ids - identified_ids and len(
        identified_ids
    ) > 0.99 * len(safe_ids)
    assert {5005, 5006} <= identified_ids - deduped_ids and stage_outputs[
        2
    ].doc_id.is_unique
    assert mixed_ids < deduped_ids and len(mixed_ids) == pytest.approx(
        len(deduped_ids) / 2, rel=0.2
    )
    assert sorted(encoded.doc_id) == sorted(mixed_ids) and encoded.round_trip.all()

    folders = workspace.table("sentencepiece").folders()
    assert corpus_pipeline.run(spark, str(tmp_path), workspace.root).count() == len(
        encoded
    )
    assert workspace.table("sentencepiece").folders() == folders


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, small_dir, stage):
    assert stage(spark, documents(spark, []), small_dir).collect() == []
