"""Parse and validate raw registry files in bulk, line by line.

The input has ``line_no, file_name, line_text``, and each file's lowest-numbered line is its header.
Lines are joined to a header lookup and parsed independently, so one large file parallelizes as
well as many small ones, and a malformed line never affects other lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    expr,
    isnull,
    lit,
    nullif,
    regexp_replace,
    reverse,
    transform,
    when,
)

from formtally.errors import fail_on_rows
from formtally.functions.csv_text import split_line, unquote
from formtally.functions.rules import first_matching_rule
from formtally.functions.text import is_blank, strict_number
from formtally.operators.registry import (
    all_hashes_are_integers,
    has_loadable_hash,
    normalize_hash_if,
)
from formtally.operators.skew import join_lookup
from formtally.sources.registry_file import (
    HASH_HEADING,
    HASH_POSITION,
    INN_HEADING,
    INN_POSITION,
    REGISTRY_HEADER,
)
from formtally.storage.publish import publish_tables
from formtally.storage.workspace import materialize

VERDICT_COLUMNS = ("line_no", "file_name", "status", "hash", "inn")


def read_by_name(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each non-empty data line, resolving columns from its file's header.

    The status is ``missing_column``, ``bad_line``, ``blank_inn``, ``bad_inn`` or ``ok``.
    """
    header_fields = split_line(regexp_replace("header", "\\A\ufeff|\\r\\z", ""))
    layouts_df = (
        lines_df.groupBy("file_name")
        .agg(
            expr("min(line_no) AS header_no"),
            expr("min_by(line_text, line_no) AS header"),
        )
        .withColumn("headings", transform(header_fields, unquote))
        .select(
            "file_name",
            "header_no",
            array_size("headings").alias("width"),
            _last_heading_index(HASH_HEADING).alias("hash_at"),
            _last_heading_index(INN_HEADING).alias("inn_at"),
        )
    )
    parsed_df = _parse_lines(
        lines_df.filter(~col("line_text").isin("", "\r")), layouts_df
    )
    status = first_matching_rule(
        missing_column=~col("has_columns"),
        bad_line=isnull("hash"),
        blank_inn=col("blank_inn"),
        bad_inn=isnull("inn"),
        otherwise="ok",
    )
    return parsed_df.withColumn("status", status).select(*VERDICT_COLUMNS, "line_text")


def read_by_position(lines_df: DataFrame) -> DataFrame:
    """Parse fields 2 and 6 of each data line and check the registry table's key constraints.

    The status is ``bad_line``, ``bad_inn``, ``bad_hash``, ``repeated_inn`` or ``loaded``.
    """
    layouts_df = lines_df.groupBy("file_name").agg(
        expr("min(line_no) AS header_no"),
        expr(f"{len(REGISTRY_HEADER)} AS width"),
        expr(f"{HASH_POSITION} AS hash_at"),
        expr(f"{INN_POSITION} AS inn_at"),
    )
    parsed_df = _parse_lines(lines_df, layouts_df)
    duplicate_inns_df = (
        parsed_df.filter(has_loadable_hash())
        .groupBy("file_name", "inn")
        .agg(expr("min(line_no) AS loaded_no"), expr("count(*) AS lines"))
        .filter("lines > 1")
    )
    status = first_matching_rule(
        bad_line=isnull("hash"),
        bad_inn=isnull("inn"),
        bad_hash=~has_loadable_hash(),
        repeated_inn=expr("line_no > loaded_no"),
        otherwise="loaded",
    )
    return (
        join_lookup(
            parsed_df,
            duplicate_inns_df,
            ["file_name", "inn"],
            "left",
            spread_by="line_no",
        )
        .withColumn("status", status)
        .select(*VERDICT_COLUMNS, "line_text")
    )


def canonical_delivery_hashes(lines_df: DataFrame) -> DataFrame:
    """Return valid lines, normalizing hashes in files where every parsed hash is an integer."""
    parsed_df = read_by_name(lines_df).filter("hash IS NOT NULL")
    file_flags_df = parsed_df.groupBy("file_name").agg(
        all_hashes_are_integers().alias("rewritten")
    )
    valid_df = join_lookup(
        parsed_df.filter("status = 'ok'"),
        file_flags_df,
        "file_name",
        spread_by="line_no",
    )
    normalized_hash = normalize_hash_if(col("rewritten")).alias("hash")
    return valid_df.select("line_no", "file_name", normalized_hash, "inn", "rewritten")


def store_deliveries(
    results_df: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write valid lines to ``entries`` and rejected lines, with their raw text, to ``quarantine``.

    In ``strict`` mode, fail before writing if a line is rejected for anything other than a blank
    INN, which is how the registry lists a holding company. Return the stored validation results.
    """
    is_valid = col("status").isin("ok", "loaded")
    rejected_df = results_df.filter(~is_valid)
    if strict:
        fail_on_rows({"the deliveries": rejected_df.filter("status != 'blank_inn'")})
    published_tables = publish_tables(
        {
            "entries": results_df.filter(is_valid).drop("line_text"),
            "quarantine": rejected_df,
        },
        output_dir,
    )
    return published_tables["entries"].unionByName(
        published_tables["quarantine"].drop("line_text")
    )


def _last_heading_index(column_name: str) -> Column:
    """Return the last 0-based index of ``column_name`` in ``headings``, or null if absent."""
    reverse_position = nullif(array_position(reverse("headings"), column_name), lit(0))
    return (array_size("headings") - reverse_position).cast("int")


def _parse_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Extract ``hash`` and ``inn`` from each data line. The hash is null only if parsing fails.

    The result is materialized because splitting lines costs far more than any downstream step.
    """
    fields = split_line(regexp_replace("line_text", r"\r\z", ""))
    has_columns = expr("hash_at IS NOT NULL AND inn_at IS NOT NULL")
    is_parseable = has_columns & expr("array_size(fields) = width")
    parsed_df = (
        join_lookup(lines_df, layouts_df, "file_name", spread_by="line_no")
        .filter("line_no > header_no")
        .withColumn("fields", fields)
        .withColumns(
            {
                "has_columns": has_columns,
                "hash": when(is_parseable, unquote(expr("get(fields, hash_at)"))),
                "inn_text": when(is_parseable, unquote(expr("get(fields, inn_at)"))),
            }
        )
    )
    return materialize(
        parsed_df.select(
            *lines_df.columns,
            "has_columns",
            "hash",
            is_blank("inn_text").alias("blank_inn"),
            strict_number("inn_text").alias("inn"),
        )
    )
