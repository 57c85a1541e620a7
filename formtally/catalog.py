"""The three reporting forms and the two catalogs that map their numbered fields to metrics."""

from collections.abc import Iterator
from dataclasses import dataclass, replace


def _field_names(*numbers: int) -> tuple[str, ...]:
    return tuple(f"field{number}" for number in numbers)


@dataclass(frozen=True)
class Form:
    """A wide table that companies file every quarter or, if ``annual``, every year."""

    name: str
    database_table: str
    fields: tuple[str, ...]
    annual: bool = False


RA = Form(
    "form_ra",
    "formDataRA",
    _field_names(*range(2, 15), *range(18, 26), 34, 161, 162, 341),
)
OZ = Form("form_oz", "formDataOZ", _field_names(7, 13))
RCP = Form("form_rcp", "formDataRCP", _field_names(1, 2, 7, 8, 9, 10, 131), annual=True)

# In order of precedence: defects and claims (RA), costs (OZ), contracts and restoration (RCP).
FORMS = (RA, OZ, RCP)


@dataclass(frozen=True)
class Metric:
    """A named measure that sums one or more fields of a form."""

    name: str
    form: Form
    fields: tuple[str, ...]

    @property
    def row_sql(self) -> str:
        """SQL expression for one row's value. Multi-field metrics treat null fields as zero."""
        if len(self.fields) == 1:
            return self.fields[0]
        return " + ".join(f"coalesce({field}, 0)" for field in self.fields)


def metric(name: str, form: Form, *field_numbers: int) -> Metric:
    """Create a validated metric from a form's field numbers."""
    fields = _field_names(*field_numbers)
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} cannot be used as a column name")
    if not fields or not set(fields) <= set(form.fields):
        raise ValueError(f"{name} must sum fields of {form.name}, not {fields}")
    return Metric(name, form, fields)


class Catalog:
    """An ordered list of metrics, grouped by form in ``FORMS`` order."""

    def __init__(self, *metrics: Metric):
        self.metrics = tuple(sorted(metrics, key=lambda item: FORMS.index(item.form)))
        self.names = tuple(item.name for item in self.metrics)
        self.forms = tuple(dict.fromkeys(item.form for item in self.metrics))
        if len({name.lower() for name in self.names}) < len(self.names):
            raise ValueError("a catalog cannot name a metric twice")

    def __iter__(self) -> Iterator[Metric]:
        return iter(self.metrics)

    def __len__(self) -> int:
        return len(self.metrics)

    def of(self, *forms: Form) -> "Catalog":
        """Return a catalog of the metrics sourced from the given forms."""
        return Catalog(*(item for item in self if item.form in forms))

    def pick(self, *names: str) -> "Catalog":
        """Select metrics by name, so that a job reads only the fields it needs."""
        return self.pick_as(**{name: name for name in names})

    def pick_as(self, **aliases: str) -> "Catalog":
        """Select and rename metrics, e.g. ``pick_as(claims="Claims_count")``."""
        by_name = dict(zip(self.names, self.metrics))
        return Catalog(
            *(replace(by_name[old], name=new) for new, old in aliases.items())
        )

    def array_sql(self, template: str) -> str:
        """Build a SQL array by formatting the template with each metric's ``{name}`` or ``{row}``."""
        elements = (template.format(name=item.name, row=item.row_sql) for item in self)
        return f"array({', '.join(elements)})"


# Metric names and field numbers of the dense and sparse reports. The names appear in the output,
# so their inconsistent capitalization must be preserved.
CATALOG_A = Catalog(
    metric("Accepted_Claims", RA, 14),
    metric("Achieved_Reliability_Metrics", RA, 11),
    metric("Claims_count", RA, 13),
    metric("Construction_Defects_Total", RA, 18),
    metric("Contract_Quality_Failure_Tracker", RA, 9),
    metric("Deviation_Approvals_Count", RA, 9),
    metric("Factory_Defects_Total", RA, 19),
    metric("Factory_PKI_Defect_Total", RA, 20),
    metric("False_Defects_Total", RA, 341),
    metric("First_Pass_Accepted_Count", RA, 7),
    metric("Manufactured_Items_Total", RA, 8),
    metric("Mean_Time_To_Restoration", RA, 34),
    metric("Other_Defect_Total", RA, 24),
    metric("Presented_Product_Count", RA, 6),
    metric("Suspension_Tracker", RA, 10),
    metric("Target_Reliability_Metrics", RA, 12),
    metric("Track_Defects", RA, 5),
    metric("track_Factory_Defects", RA, 161),
    metric("track_Usage_Defects", RA, 162),
    metric("Unknown_Defects_Total", RA, 23),
    metric("Usage_Defects_Total", RA, 22),
    metric("Usage_PKI_Defect_Total", RA, 21),
    metric("Warranty_Product", RA, 2),
    metric("Cost_Calculator", OZ, 13),
    metric("Post_Sale_Repair_Costs", OZ, 7),
    metric("Contracts_Realize", RCP, 10),
    metric("Cost_Product", RCP, 2),
    metric("Fake_Product_Incidents_Counter", RCP, 131),
    metric("One_Time_Restored_Count", RCP, 8),
    metric("Product_Defect_Fatality_Monitor", RCP, 1),
    metric("Products_Requiring_Restoration", RCP, 7),
)

# Metric names and field numbers of the keyed report.
CATALOG_B = Catalog(
    metric("Claims_count", RA, 13),
    metric("Cost_Product", RA, 3),
    metric("Incoming_SON_Tracker", RA, 25),
    metric("Suspension_Tracker", RA, 10),
    metric("track_Usage_Defects", RA, 162),
    metric("track_Factory_Defects", RA, 161),
    metric("Track_Defects", RA, 162, 161),
    metric("Post_Sale_Repair_Costs", RA, 4),
    metric("Accepted_Claims", RA, 14),
    metric("Construction_Defects_Total", RA, 18),
    metric("Factory_Defects_Total", RA, 19),
    metric("Usage_Defects_Total", RA, 22),
    metric("Factory_PKI_Defect_Total", RA, 20),
    metric("Usage_PKI_Defect_Total", RA, 21),
    metric("Unknown_Defects_Total", RA, 23),
    metric("False_Defects_Total", RA, 341),
    metric("Other_Defect_Total", RA, 24),
    metric("Deviation_From_CD_TD_Total", RA, 9),
    metric("Warranty_Product", RA, 2),
    metric("Presented_Product_Count", RA, 6),
    metric("First_Pass_Accepted_Count", RA, 7),
    metric("Manufactured_Items_Total", RA, 8),
    metric("Deviation_Approvals_Count", RA, 9),
    metric("Target_Reliability_Metrics", RA, 12),
    metric("Achieved_Reliability_Metrics", RA, 11),
    metric("Mean_Time_To_Restoration", RA, 34),
    metric("Cost_Calculator", OZ, 13),
    metric("Product_Defect_Fatality_Monitor", RCP, 1),
    metric("Contract_Quality_Failure_Tracker", RCP, 9),
    metric("Fake_Product_Incidents_Counter", RCP, 131),
    metric("Products_Requiring_Restoration", RCP, 8),
    metric("One_Time_Restored_Count", RCP, 9),
    metric("Contracts_Realize", RCP, 10),
)

# Defect counts by root cause. Ties are broken in favor of the cause listed first.
DEFECT_CAUSES = CATALOG_A.pick(
    "Construction_Defects_Total",
    "Factory_Defects_Total",
    "Factory_PKI_Defect_Total",
    "Usage_PKI_Defect_Total",
    "Usage_Defects_Total",
    "Unknown_Defects_Total",
    "Other_Defect_Total",
    "False_Defects_Total",
)
