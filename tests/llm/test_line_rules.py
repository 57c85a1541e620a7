"""Test line filtering rules on synthetic lines, and text metrics against the reference SQL."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from formtally.llm import line_rules
from formtally.llm.line_rules import (
    CleaningThresholds,
    first_violated_rule,
    clean_documents,
)
from formtally.llm.queries import line_rule_verdicts
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_edge_case_corpus,
    get_executed_plan,
    generate_prose,
    run_duckdb_sql,
    write_corpus,
)
from tests.tables import assert_same_rows

LINE_CASES = {
    "A plain sentence ends here.": None,
    'She asked: "Why?"': None,
    "One sentence ends. The next is cut o": None,
    "これは文です。": None,
    "यह एक वाक्य है।": None,
    "یہ ایک جملہ ہے۔": None,
    "Սա նախադասություն է։": None,
    "Prices rose by 5% in the year, as sales & costs did.": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Skip to main content »": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "© Example Press. All Rights Reserved.": "boilerplate",
    "The essay asks what a privacy policy is for. " * 5: None,
    "a heading without an end": "punctuation",
    "see example.org": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "some### noisy$$$ words***.": "punctuation",
}


def passes(line):
    num_segments = len(re.findall(line_rules.SEPARATOR, line)) + 1
    return not (
        (num_segments >= 3 and len(line) <= 30 * num_segments)
        or (len(line) <= 30 and re.search(line_rules.MENU_ENTRY, line, re.ASCII))
        or (len(line) <= 200 and re.search(line_rules.NOTICE, line, re.ASCII))
        or not re.search(line_rules.SENTENCE_END, line, re.ASCII)
        or 20 * len(re.findall(line_rules.STRAY_PUNCTUATION, line)) > len(line)
    )


def reference_line_filter(text):
    """Filter lines in pure Python and return the document's keep flag and cleaned text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    clean_lines = list(filter(passes, lines))
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    meets_min_retention = 10 * len("".join(clean_lines)) >= 6 * len("".join(lines))
    return 50 <= len(words) >= 2 * len(
        repeated_positions
    ) and meets_min_retention, "\n".join(clean_lines)


def test_keep_flags_and_cleaned_texts_match_reference(spark):
    rng = random.Random(2)
    lines = [*LINE_CASES, *(generate_prose(rng, 2) for _ in range(9))]
    mixed_texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 15))) for _ in range(300)
    ]
    texts = [
        " ".join(f"शब्द{i}" for i in range(60)) + "।",
        *generate_edge_case_corpus(),
        *mixed_texts,
    ]
    rows = index_by_doc_id(clean_documents(documents(spark, texts)))
    actual = [
        (rows[doc_id].kept, rows[doc_id].clean_text) for doc_id in range(len(texts))
    ]
    assert (
        actual == [reference_line_filter(text or "") for text in texts] and rows[0].kept
    )


def test_reports_first_violated_rule_per_line(spark):
    lines_df = documents(spark, list(LINE_CASES))
    assert (
        dict(lines_df.select("text", first_violated_rule(col("text"))).collect())
        == LINE_CASES
    )


def test_drops_failing_lines_and_preserves_order(spark):
    body = generate_prose(random.Random(1), 40)
    (row,) = clean_documents(
        documents(spark, ["\n \n".join([*LINE_CASES, body])])
    ).collect()
    assert row.clean_text == "\n".join(
        [*(line for line, rule in LINE_CASES.items() if not rule), body]
    )
    assert (row.n_navigation, row.n_boilerplate, row.n_punctuation, row.kept) == (
        3,
        2,
        4,
        True,
    )


def test_document_thresholds_are_inclusive(spark):
    fifty_words = " ".join(f"w{i:04d}" for i in range(50)) + "."
    repeated_phrase = " ".join(f"r{i}" for i in range(25))
    expected = {
        fifty_words: True,
        fifty_words[6:]: False,
        f"{fifty_words}\n{'x' * 200}": True,
        f"{fifty_words}\n{'x' * 201}": False,
        f"{repeated_phrase} {repeated_phrase} {fifty_words}": True,
        f"{repeated_phrase} {repeated_phrase} {fifty_words[6:]}": False,
        None: False,
    }
    rows = index_by_doc_id(
        clean_documents(
            documents(spark, list(expected)), CleaningThresholds(most_lost_percent=40)
        )
    )
    assert [rows[doc_id].kept for doc_id in range(len(expected))] == list(
        expected.values()
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_metrics_match_reference_sql(spark, medium_tables, tmp_path, tables):
    data_dir = (
        medium_tables
        if tables == "sample"
        else write_corpus(tmp_path, generate_edge_case_corpus())
    )
    expected = run_duckdb_sql("text_measures", data_dir)
    report_df = line_rule_verdicts(spark, data_dir)
    assert_same_rows(report_df.select(expected.column_names).toArrow(), expected)
    assert report_df.where("base_failed AND kept").isEmpty()


def test_keep_flags_agree_with_quality_labels(spark, medium_tables):
    rows = index_by_doc_id(
        line_rule_verdicts(spark, medium_tables).where("n_words >= 50")
    )
    labels = pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    for quality, min_recall in ((1, 0.95), (0, 0.8)):
        doc_ids = {
            label["doc_id"] for label in labels if label["quality"] == quality
        } & rows.keys()
        assert sum(
            rows[doc_id].kept == quality for doc_id in doc_ids
        ) >= min_recall * len(doc_ids)


def test_plan_splits_each_text_once_with_downstream_filter(spark, medium_tables):
    cleaned_df = clean_documents(
        spark.read.parquet(f"{medium_tables}/documents.parquet")
    )
    plan = get_executed_plan(cleaned_df.where("kept").select("clean_text"))
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)
    assert (
        plan.count("sort_array")
        == len(re.findall(r"extract_all\(text#\d+, \[\^", plan))
        == 1
    )
