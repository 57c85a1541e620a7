"""Test winnowing-based decontamination against brute-force window comparison."""

import random
import re

import pytest

from formtally.llm.decontamination import drop_contaminated, find_contamination, winnow
from formtally.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    get_executed_plan,
    run_duckdb_sql,
    words,
    write_corpus,
)
from tests.tables import assert_same_rows


def assert_matches_sql(spark, data_dir):
    report = benchmark_overlap(spark, data_dir).toArrow()
    assert_same_rows(report, run_duckdb_sql("benchmark_overlap", data_dir))
    assert set(report["contaminated"].to_pylist()) == {True, False}


def test_report_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(spark, medium_tables)


@pytest.mark.parametrize("vocabulary", ["ab", "abcdefg"])
def test_matches_sql_for_varied_item_lengths_and_small_vocabulary(
    cluster_like, tmp_path, vocabulary
):
    rng = random.Random(1)

    def generate_text(size):
        return "".join(
            word + rng.choice(" ,\n") for word in rng.choices(vocabulary, k=size)
        )

    items = [
        *(generate_text(size) for size in range(4, 16)),
        "x",
        "two WORDS",
        "a " * 12,
        *EDGE_CASE_TEXTS[:8],
    ]
    texts = [
        f"{generate_text(rng.randrange(9))} {item} {generate_text(rng.randrange(9))}"
        for item in items * 3
    ]
    texts += [
        *(generate_text(rng.randrange(200)) for _ in range(30)),
        "a " * 40,
        *EDGE_CASE_TEXTS,
    ]
    texts += [text.upper() for text in texts if text]
    assert_matches_sql(cluster_like, write_corpus(tmp_path, texts, items))


def test_fingerprints_are_sparse_and_cover_every_window(spark):
    words_df = spark.createDataFrame(
        [(words(random.Random(2), 3000),)], "words array<string>"
    )
    starts = sorted(
        row.start for row in winnow(words_df, [10]).select("start").collect()
    )
    assert starts[0] == 0 and starts[-1] > 2990 - 6
    assert max(current - previous for previous, current in zip(starts, starts[1:])) <= 6
    assert len(starts) < 1000


def test_reports_exact_spans_and_items_and_ignores_nine_word_overlaps(spark):
    item = [f"w{i}" for i in range(30)]
    texts = [
        ["own", *item[:12], "own", *item[15:25]],
        [*item[:9], "own", *item[9:18]],
        ["solo"],
    ]
    docs_df = documents(spark, [" ".join(text) for text in texts])
    items = [
        ("q2", " ".join(item)),
        ("q1", " ".join(item[15:])),
        (None, "solo"),
        ("q3", None),
    ]
    benchmark_df = spark.createDataFrame(items * 2, "item_id string, text string")
    contamination_df = find_contamination(docs_df, benchmark_df)
    assert index_by_doc_id(contamination_df) == {
        0: (0, 24, [(1, 13), (14, 24)], ["q1", "q2"]),
        1: (1, 19, [], []),
        2: (2, 1, [(0, 1)], []),
    }
    assert list(index_by_doc_id(drop_contaminated(docs_df, benchmark_df))) == [1]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(contamination_df)
    )


def test_scans_documents_once_regardless_of_item_lengths(run_and_list_plans, tmp_path):
    data_dir = write_corpus(
        tmp_path, ["a b c"], ["x " * size for size in (1, 3, 7, 12)]
    )
    plans = run_and_list_plans(lambda spark: benchmark_overlap(spark, data_dir))
    final_plans = "".join(
        plan.split("== Initial Plan ==")[0] for plan in plans if "AS lowest" in plan
    )
    assert final_plans.count("Scan parquet") == len(["documents", "sieve"])
    assert not any(re.search("Python|Pandas|Arrow", plan) for plan in plans)


def test_empty_benchmark_flags_no_documents(spark):
    docs_df = documents(spark, ["some words", None])
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    assert index_by_doc_id(find_contamination(docs_df, benchmark_df)) == {
        0: (0, 2, [], []),
        1: (1, 0, [], []),
    }
    assert drop_contaminated(docs_df, benchmark_df).count() == 2
