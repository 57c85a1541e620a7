"""A golden dataset small enough to verify by hand. All companies are fictional.

Only Alpha and Beta appear in the report: Gamma has no submissions, Delta is not registered and
company 99 does not exist.
"""

from tests.tables import make_registry_row, make_form_row, write_tables

BETA_NAME = 'АО "Бета", цех'

COMPANIES = [
    (1, "Alpha", "7700000001"),
    (2, BETA_NAME, "0274000002"),
    (3, "Gamma", "7700000003"),
    (4, "Delta", "7700000004"),
]
REGISTRY = [
    make_registry_row(0, "h1", "7700000001"),
    make_registry_row(1, "h2", "274000002"),
    make_registry_row(2, "h3", "7700000003"),
]
FORM_RA = [
    make_form_row(1, "2024-03-01", field5=10, field13=2, field161=1),
    make_form_row(1, "2024-03-01", field5=5, field13=3, field161=2),
    make_form_row(1, "2024-06-01", field13=7, field162=4),
    make_form_row(4, "2024-03-01", field13=1),
    make_form_row(99, "2024-03-01", field13=1),
]
FORM_OZ = [make_form_row(2, "2024-03-01", field7=20, field13=100.5)]
FORM_RCP = [
    make_form_row(1, "2024-03-01", field7=1, field8=2, field9=3),
    make_form_row(1, "2024-12-01", field7=10, field8=20, field9=30),
]


def write_golden_dataset(folder, **overrides):
    """Write the golden dataset to a source folder, with optional per-table overrides."""
    tables = {
        "companies": COMPANIES,
        "registry": REGISTRY,
        "company_file": [(int(row["inn"]), row["hash"]) for row in REGISTRY],
        "form_ra": FORM_RA,
        "form_oz": FORM_OZ,
        "form_rcp": FORM_RCP,
    }
    return write_tables(folder, **{**tables, **overrides})
