"""Evaluate named rule conditions into a status column or one row per matching rule."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, explode, when


def first_matching_rule(*, otherwise: str, **rules: Column) -> Column:
    """Return the name of the first rule whose condition is true, or ``otherwise`` if none is."""
    (name, condition), *remaining_rules = rules.items()
    status = when(condition, name)
    for name, condition in remaining_rules:
        status = status.when(condition, name)
    return status.otherwise(otherwise)


def explode_matching_rules(**rules: Column) -> Column:
    """Explode into one ``rule`` row per true condition, dropping rows that match no rule."""
    rule_names = array(*(when(condition, name) for name, condition in rules.items()))
    return explode(array_compact(rule_names)).alias("rule")
