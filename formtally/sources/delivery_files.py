"""Read raw registry deliveries: a CSV file or a directory of files with differing layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from formtally.operators.running import running_totals
from formtally.operators.skew import join_lookup
from formtally.sources.csv_records import CsvRecords, scan_text
from formtally.storage.workspace import materialize


def read_delivery_lines(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read files as a ``registry_lines`` table, numbering lines from 1 across files in name order.

    By default each line is independent, so an unclosed quote cannot corrupt other lines. With
    ``multiline``, values may contain line breaks, as the exports allow, and each "line" is a full
    record. In both modes, large files are split across tasks.
    """
    if multiline:
        raw_df = (
            CsvRecords(spark, path).texts().selectExpr("file", "0L", "number", "record")
        )
    else:
        raw_df = scan_text(spark, [path], lineSep="\n").selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id()",
            "value",
        )
    lines = materialize(raw_df.toDF("file", "split", "turn", "line_text"))
    split_stats = lines.groupBy("file", "split").agg(
        expr("count(*) AS size"), expr("max(turn) AS last_turn")
    )
    offsets = running_totals(
        materialize(split_stats), [], ["file", "split"], {"last_no": "size"}
    )
    return join_lookup(
        lines, materialize(offsets), ["file", "split"], spread_by="turn"
    ).selectExpr(
        "last_no - last_turn + turn AS line_no",
        "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) AS file_name",
        "line_text",
    )
