"""Tests for reading directories, databases and registry files, and for CSV round trips."""

import csv
from datetime import date
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from formtally import FORMS, OZ, Database, InputError, Tables
from formtally.plans.extract import SOURCE_TABLES, extract_tables
from formtally.sources.csv_files import csv_reader, write_csv
from formtally.storage.files import Location
from tests.golden import FORM_RA, write_golden_dataset
from tests.tables import (
    assert_same_rows,
    make_form_row,
    collect_sorted_rows,
    write_tables,
)


def collect_in_file_order(registry_df):
    return [(row.hash, row.inn) for row in registry_df.orderBy("row_no").collect()]


@pytest.fixture
def registry_file(tmp_path):
    def write(text, name="registry.csv"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Load the golden dataset into in-memory Derby, which ships with Spark and opens no port."""
    data_dir = tmp_path_factory.mktemp("database")
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(data_dir / "derby.log")
    )
    orphan_rows = [make_form_row(None, None), make_form_row(-9, None)]
    tables = Tables(
        spark, write_golden_dataset(data_dir, form_ra=[*FORM_RA, *orphan_rows])
    )
    url = "jdbc:derby:memory:forms;create=true"
    dfs_by_table = {"companies": tables.as_stored("companies")}
    for form in FORMS:
        df = tables.form(form).drop("submitted_at")
        dfs_by_table[form.database_table] = df.withColumnRenamed(
            "company_id", "companyId"
        )
    for name, df in dfs_by_table.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)
    return Database(url, connections=3), tables


def test_partitioned_jdbc_read_returns_all_rows(spark, database):
    db_config, file_tables = database
    jdbc_tables = Tables(spark, db_config)
    for form in FORMS:
        assert jdbc_tables.form(form).rdd.getNumPartitions() == 3
        assert collect_sorted_rows(jdbc_tables.form(form)) == collect_sorted_rows(
            file_tables.form(form)
        )
    assert collect_sorted_rows(jdbc_tables.companies) == collect_sorted_rows(
        file_tables.companies
    )
    with pytest.raises(InputError, match="company_file"):
        jdbc_tables.as_stored("company_file")


def test_jdbc_partitions_are_balanced_for_skewed_keys(spark, database, tmp_path):
    periods = [
        None,
        *(
            f"{year}-{month:02d}-01"
            for year in range(2018, 2026)
            for month in (3, 6, 9)
        ),
    ]
    company_ids = [*[7] * 20, *[None] * 10, *range(8), 2**40]
    form_rows = [
        make_form_row(company_id, period, field7=i)
        for i, company_id in enumerate(company_ids)
        for period in periods
    ]
    company_file_rows = [(i**4, "h") for i in range(600)]
    file_tables = Tables(
        spark, write_tables(tmp_path, form_oz=form_rows, company_file=company_file_rows)
    )
    url = "jdbc:derby:memory:lopsided;create=true"
    costs_df = (
        file_tables.form(OZ)
        .drop("submitted_at")
        .withColumnRenamed("company_id", "companyId")
    )
    for name, df in {
        OZ.database_table: costs_df,
        "company_file": file_tables.company_file,
    }.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)

    jdbc_tables = Tables(spark, Database(url, connections=6))
    for name in (OZ.name, "company_file"):
        jdbc_df = jdbc_tables.typed(name)
        partition_sizes = [
            size for _, size in jdbc_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            len(partition_sizes) == 6
            and max(partition_sizes) < 1.25 * sum(partition_sizes) / 6
        )
        assert collect_sorted_rows(jdbc_df) == collect_sorted_rows(
            file_tables.typed(name)
        )


def test_password_is_excluded_from_url_and_repr():
    # These are dummy credentials.
    db_config = Database.mysql("db.example", 3307, "reader", "not-a-secret", "quality")
    assert db_config.url.startswith("jdbc:mysql://db.example:3307/quality?")
    assert db_config.properties["password"] == "not-a-secret"
    assert "not-a-secret" not in repr(db_config)


def test_extracts_match_source_and_overwrite_previous_output(
    spark, sample_tables, awkward_tables, tmp_path
):
    extract_tables(spark, sample_tables, str(tmp_path))
    extracted_tables = extract_tables(spark, awkward_tables, str(tmp_path))
    for table in SOURCE_TABLES:
        expected = pq.read_table(f"{awkward_tables}/{table}.parquet")
        assert_same_rows(extracted_tables.as_stored(table).toArrow(), expected)


def test_extract_fails_before_writing_if_table_or_column_is_missing(spark, tmp_path):
    source = write_golden_dataset(tmp_path / "source")
    path = f"{source}/form_rcp.parquet"
    pq.write_table(pq.read_table(path).drop_columns("field131"), path)
    with pytest.raises(InputError, match="form_rcp lacks the columns field131"):
        extract_tables(spark, source, str(tmp_path / "copies"))
    with pytest.raises(InputError, match="cannot read table companies"):
        extract_tables(spark, str(tmp_path / "nowhere"), str(tmp_path / "copies"))
    assert not (tmp_path / "copies").exists()


def test_source_columns_are_cast_to_expected_types(spark, tmp_path):
    source_data = {
        "field13": [0.125],
        "field7": [3],
        "Period": ["2024-03-01"],
        "company_id": ["1"],
    }
    pq.write_table(pa.table(source_data), tmp_path / "form_oz.parquet")
    rows = collect_sorted_rows(Tables(spark, str(tmp_path)).form(OZ))
    assert rows == [(1, date(2024, 3, 1), 3, Decimal("0.125"), None)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'я",\\\n\r\0 #'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [[text, str(i), text] for i, text in enumerate(texts)]
    path = tmp_path / "texts.csv"
    write_csv(spark.createDataFrame(rows), ["a", "n", "b"], str(path), single_file=True)

    with path.open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file, strict=True)) == [["a", "n", "b"], *rows]
    assert f"\n# \\,{texts.index('# \\')},# \\\n" in path.read_bytes().decode()
    actual_df = csv_reader(spark).csv(str(path), header=True).fillna("")
    assert list(map(list, actual_df.collect())) == rows


def test_csv_part_files_respect_row_limit_and_preserve_order(spark, tmp_path):
    write_csv(
        spark.range(25, numPartitions=1), ["n"], str(tmp_path / "out"), rows_per_part=10
    )
    parts = [
        part.read_text().split()[1:] for part in sorted(tmp_path.glob("out/part-*"))
    ]
    assert list(map(len, parts)) == [10, 10, 5]
    assert sum(parts, []) == list(map(str, range(25)))


def test_csv_header_quoting_matches_in_part_files_and_single_file(spark, tmp_path):
    df = spark.range(1, numPartitions=1).selectExpr("id", "id")
    header = ['a,"b"', "c"]
    write_csv(df, header, str(tmp_path / "parts"))
    write_csv(df, header, str(tmp_path / "one"), single_file=True)
    (part,) = tmp_path.glob("parts/part-*")
    assert (tmp_path / "one").read_text() == part.read_text() == '"a,""b""",c\n0,0\n'


@pytest.mark.parametrize("texts", [["a", "", "bc"], [""]])
def test_file_merge_uses_native_concat_when_supported(
    spark, tmp_path, monkeypatch, texts
):
    parts = [Location(spark, f"{tmp_path}/{i}") for i in range(len(texts))]
    for part, text in zip(parts, texts):
        part.write_text(text)
    merged_file = Location(spark, f"{tmp_path}/joined")
    merged_file._system = merged_file._system.getRawFileSystem()
    monkeypatch.delattr("formtally.storage.files.COPY_BUFFER_BYTES")
    merged_file.join_from(parts)
    assert merged_file.read_text() == "".join(texts)
