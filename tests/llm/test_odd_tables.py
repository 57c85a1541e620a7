"""Edge cases shared by all operators: null and duplicate IDs, column conflicts and empty tables."""

import random

import pytest
from pyspark.sql.functions import lit
from formtally.llm.corpus import add_surrogate_key
from formtally.llm.scratch import Scratch
from formtally.storage.files import Location
from formtally.storage.workspace import get_shared_root
from tests.llm.corpora import generate_prose

CONFLICTING_COLUMNS = "key row words spans items ids score kept start fingerprint data role redacted".split()

FIRST, SECOND, THIRD, VERY_LONG = (
    generate_prose(random.Random(n), n) for n in (12, 13, 14, 20_000)
)
EDGE_CASE_ROWS = [
    *[
        (1, FIRST),
        (1, FIRST),
        (2, SECOND),
        (2, None),
        (None, THIRD),
        (None, SECOND),
        (None, None),
    ],
    *[(-(2**63), ""), (2**63 - 1, VERY_LONG)],
]


def build_labels(docs):
    return docs.selectExpr("doc_id", "int(pmod(doc_id, 2)) AS quality", "score")


def build_benchmark(docs):
    return docs.filter("doc_id = 2").withColumnRenamed("doc_id", "item_id")


def create_edge_case_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def test_surrogate_keys_are_unique_and_ordered_by_doc_id(spark):
    rows = (
        add_surrogate_key(create_edge_case_documents(spark, EDGE_CASE_ROWS[:-1] * 50))
        .select("key", "doc_id")
        .collect()
    )
    assert len({row.key for row in rows}) == len(rows) == 400
    doc_ids = [row.doc_id for row in sorted(rows)]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))


def test_scratch_tables_use_shared_root_and_are_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Scratch() as scratch:
        path, *_ = scratch.store(spark.range(3)).inputFiles()
        assert get_shared_root(spark).removeprefix("file:") in path
        raise ZeroDivisionError
    assert not Location(spark, path).exists()
