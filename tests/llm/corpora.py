"""Small synthetic corpora and shared helpers for the tests."""

import random
import zlib
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi nu re sa ti vo é ñu ber ston".split()

EDGE_CASE_TEXTS = [
    *[None, "", " \t\r\n\x0b\x0c", "x", "Two words", "three little WORDS"],
    "no break \x1cseparator İK ΣΣ.Σ nul\0byte \U0001f3ed́",
    "same " * 300,
    "a" * 3000,
    "line one.\nline one.\n\n \nline two.\r\nline one.",
]


def words(rng, count):
    """Generate random words that are unlikely to form repeated n-grams."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def generate_prose(rng, num_sentences):
    """Generate sentences of random words, with a few sentences per line."""
    sentences = (
        " ".join(words(rng, rng.randint(6, 14))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def generate_edge_case_corpus(seed=0, count=30):
    """Generate edge-case texts and random prose, with some duplicates of each."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 30)) for _ in range(count)),
    ]
    return texts + texts[5:14]


def documents(spark, texts):
    """Create a three-partition documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(to_arrow_table(texts)).repartition(3)


def to_arrow_table(texts, id_col="doc_id"):
    return pa.table(
        {
            id_col: pa.array(range(len(texts)), "int64"),
            "text": pa.array(texts, "string"),
        }
    )


def write_corpus(data_dir, texts, benchmark_texts=()):
    """Write the ``documents`` and ``benchmark`` Parquet tables and return their directory."""
    pq.write_table(to_arrow_table(texts), f"{data_dir}/documents.parquet")
    pq.write_table(
        to_arrow_table(benchmark_texts, "item_id"), f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def read_document_texts(data_dir):
    """Read document texts into a dict keyed by ID, replacing nulls with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def index_by_doc_id(df):
    """Collect rows into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_duckdb_sql(query_name, data_dir, **extra_tables):
    """Run a packaged SQL file in DuckDB against the corpus in ``data_dir`` and any extra tables."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        for table_name, table in extra_tables.items():
            connection.register(table_name, table)
        query = (files("formtally.llm") / "sql" / f"{query_name}.sql").read_text(
            encoding="utf-8"
        )
        return connection.sql(query).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
