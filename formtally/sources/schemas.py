"""Schema definitions for the input tables."""

from formtally.catalog import FORMS

AMOUNT = "decimal(18,2)"

# Amounts stored as other numeric types are cast to this type, which also preserves float values.
WIDE_AMOUNT = "decimal(24,6)"

_REPORT_COLUMNS = {
    "record_no": "bigint",
    "hash": "string",
    "name": "string",
    "inn": "bigint",
    "year": "bigint",
    "quarter": "string",
    "metric": "string",
    "value": AMOUNT,
}

TABLE_COLUMNS = {
    "companies": {"id": "bigint", "name": "string", "inn": "string"},
    **{
        form.name: {
            "company_id": "bigint",
            "period": "date",
            **dict.fromkeys(form.fields, AMOUNT),
            "submitted_at": "timestamp_ntz",
        }
        for form in FORMS
    },
    "registry": {
        "row_no": "bigint",
        "hash": "string",
        "parent": "string",
        "name": "string",
        "okpo": "string",
        "inn": "string",
    },
    "company_file": {"inn": "bigint", "hash": "string"},
    "registry_lines": {
        "line_no": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "inn_entries": {"entry_id": "bigint", "inn": "string"},
    "published_old": _REPORT_COLUMNS,
    "published_new": _REPORT_COLUMNS,
}

# No report needs submission timestamps, so a source may omit them. They are then read as null.
OPTIONAL_COLUMNS = {"submitted_at"}


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_COLUMNS[table].items()
    )
