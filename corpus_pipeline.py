"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns. Null text is treated as
empty, text is never truncated, rows with a null or duplicate id are processed like any other, and
empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py SOURCE OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from formtally.llm.bpe import encode_documents
from formtally.llm.corpus import read_corpus, read_table
from formtally.llm.decontamination import drop_contaminated
from formtally.llm.quality_ranker import keep_accepted
from formtally.llm.queries import load_production_vocabulary, train_quality_ranker
from formtally.llm.scratch import Scratch, store
from formtally.llm.secret_scan import redact_secrets
from formtally.llm.simhash import drop_near_duplicates
from formtally.session import build_session
from formtally.storage.publish import publish_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Keep all if there is no training data."""
    return keep_accepted(docs, train_quality_ranker(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, from each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id, n_tokens, ids`` and the ``text`` decoded from the ids."""
    vocabulary = load_production_vocabulary(spark)
    return encode_documents(docs, vocabulary, text=vocabulary.decode).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "text"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and publish its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="where to publish the encoded documents")
    args = parser.parse_args()
    publish_table(run(build_session(), args.source), args.output)


if __name__ == "__main__":
    main()
