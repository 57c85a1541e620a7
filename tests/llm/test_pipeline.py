"""End-to-end and per-stage tests for the corpus pipeline."""

import base64
import random
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from formtally.llm.secret_scan import scan_text
from tests.llm.corpora import index_by_doc_id, read_document_texts, write_corpus
from tests.llm.test_odd_tables import (
    CONFLICTING_COLUMNS,
    FIRST,
    EDGE_CASE_ROWS,
    SECOND,
    create_edge_case_documents,
)

# Fake credential for testing.
ENCODED_SECRET = base64.b64encode(b"password = not-real-1").decode()

# Edge-case rows that each filtering stage is expected to drop.
EXPECTED_DROPPED_ROWS = {
    "quality_classifier": [(2, None), (None, None), (-(2**63), "")],
    "simhash_near_dedup": [(1, FIRST), (2, None), (None, SECOND), (None, None)],
    "benchmark_decontamination": [(2, SECOND), (None, SECOND)],
    "secret_scan": [],
}


def test_pipeline_drops_or_redacts_injected_cases_and_keeps_clean_documents(
    spark, medium_tables, tmp_path
):
    original_table = pq.read_table(f"{medium_tables}/documents.parquet")
    benchmark_text = pq.read_table(f"{medium_tables}/benchmark.parquet")["text"][
        0
    ].as_py()
    sample_texts = read_document_texts(medium_tables)
    labels = pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    high_quality_texts = [
        sample_texts[label["doc_id"]] for label in labels if label["quality"]
    ]
    word_pool = " ".join(
        text for text in high_quality_texts if not scan_text(text)
    ).split(" ")
    rng = random.Random(1)
    clean, duplicate, contaminated, secret_prefix = (
        " ".join(rng.choices(word_pool, k=900)) + "." for _ in range(4)
    )
    injected_texts = [
        clean,
        duplicate,
        duplicate,
        f"{duplicate} Indeed.",
        f"{contaminated}\n{benchmark_text}",
        f"{secret_prefix} {ENCODED_SECRET}",
        "### ".join(rng.choices(word_pool, k=300)),
    ]
    rows = [
        {"doc_id": 10**6 + i, "text": text} for i, text in enumerate(injected_texts)
    ]
    injected_table = pa.Table.from_pylist(rows, original_table.schema)
    pq.write_table(
        pa.concat_tables([original_table, injected_table]),
        tmp_path / "documents.parquet",
    )
    for table in ("labels", "benchmark"):
        shutil.copyfile(
            f"{medium_tables}/{table}.parquet", tmp_path / f"{table}.parquet"
        )

    result = index_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)))
    retained_texts = {
        doc_id - 10**6: row.text for doc_id, row in result.items() if doc_id >= 10**6
    }
    assert retained_texts == {0: clean, 1: duplicate, 5: f"{secret_prefix} [REDACTED]"}
    assert (
        len({row.text for row in result.values()})
        == len(result)
        > 0.7 * len(sample_texts)
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in result.values())
    assert not any(scan_text(row.text) for row in result.values())


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    """Write an empty corpus with one benchmark item and labels that rank prose above empty text."""
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), [], [SECOND])
    labels = {"doc_id": [1, 2**63 - 1, -(2**63), None], "quality": [1, 1, 0, 0]}
    pq.write_table(pa.table(labels), f"{corpus_dir}/labels.parquet")
    return corpus_dir


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_preserves_columns(
    spark, odd_folder, name, rows
):
    docs = create_edge_case_documents(spark, rows)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_folder)
    if name == corpus_pipeline.STAGES[-1][0]:
        expected = Counter((doc_id, text or "") for doc_id, text in rows)
        assert Counter(result.select("doc_id", "text").collect()) == expected
    else:
        expected_rows = (
            Counter(rows) - Counter(EXPECTED_DROPPED_ROWS[name])
        ).elements()
        assert result.dtypes == docs.dtypes
        assert Counter(result.collect()) == Counter(
            (*row, *CONFLICTING_COLUMNS) for row in expected_rows
        )


def test_empty_input_returns_no_rows(spark, odd_folder):
    result = corpus_pipeline.run(spark, odd_folder)
    assert (result.columns, result.collect()) == (
        ["doc_id", "n_tokens", "ids", "text"],
        [],
    )
