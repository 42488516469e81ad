"""Test the output of each pipeline stage using synthetic texts and a placeholder toxic word."""

from __future__ import annotations

import corpus_pipeline
from stockturn.sources.scratch import materialize
from tests.llm.corpora import (
    create_documents_df,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def write_corpus(spark, output_dir, rows, labels):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    docs.coalesce(2).write.parquet(f"{output_dir}/documents.parquet")
    create_labels_df(spark, labels).write.parquet(f"{output_dir}/labels.parquet")
    return docs


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(spark, tmp_path):
    passage = generate_text(0, 70)
    texts = {n: generate_text(n, 80) + " zxqv" * (n % 5 == 0) for n in range(100, 400)}
    texts |= {401: texts[101], 402: f"{texts[102]} again"}
    texts |= {
        403: f"{generate_text(403, 90)}<{passage}",
        404: f"{passage}>{generate_text(404, 90)}",
    }
    rows = make_edge_case_rows(5_000) + [
        (n, text, "en", f"s{n % 3}", len(text)) for n, text in texts.items()
    ]
    docs = write_corpus(
        spark, tmp_path, rows, [(n, 1, int(n % 5 == 0)) for n in range(100, 300)]
    )

    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs[name] = docs.collect()

    def get_doc_ids(stage_name):
        return {row.doc_id for row in outputs[stage_name]}

    assert get_doc_ids("toxicity") == {row[0] for row in rows} - set(range(100, 400, 5))
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("repeated_passages")
        == get_doc_ids("toxicity") - {401, 402}
    )
    trimmed_rows = set(outputs["repeated_passages"]) - set(outputs["near_duplicates"])
    assert {row[:2] for row in trimmed_rows} == {
        (403, f"{generate_text(403, 90)}<"),
        (404, f">{generate_text(404, 90)}"),
    }
    assert [row.text for row in outputs["repeated_passages"] if row.doc_id == 21] == [
        generate_text(21, 80)
    ]
    assert set(outputs["mixing"]) < set(outputs["repeated_passages"])
    assert len(outputs["mixing"]) > len(set(outputs["mixing"]))
    assert sum(piece.start == 0 for piece in outputs["packing"]) == len(
        outputs["mixing"]
    )
    pieces = outputs["packing"]
    assert len({(piece.copy_id, piece.start) for piece in pieces}) == len(pieces)
    assert len(
        {(piece.sequence_id, piece.doc_id, piece.start) for piece in pieces}
    ) > 0.9 * len(pieces)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
