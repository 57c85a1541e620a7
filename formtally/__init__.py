"""Quarterly company quality reporting on Apache Spark."""

from formtally.catalog import CATALOG_A, CATALOG_B, FORMS, OZ, RA, RCP, Catalog, metric
from formtally.errors import InputError, RefusedRowsError
from formtally.functions.periods import DateRange
from formtally.plans.reports import DenseReport, KeyedReport, SparseReport
from formtally.session import build_session
from formtally.sources.database import Database
from formtally.sources.tables import Tables

__all__ = [
    "CATALOG_A",
    "CATALOG_B",
    "FORMS",
    "OZ",
    "RA",
    "RCP",
    "Catalog",
    "Database",
    "DateRange",
    "DenseReport",
    "InputError",
    "KeyedReport",
    "RefusedRowsError",
    "SparseReport",
    "Tables",
    "build_session",
    "metric",
]
