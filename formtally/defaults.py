"""Fixed default dates that make the predefined queries reproducible.

The CLI does not use these defaults: it leaves omitted bounds open and uses the current date.
"""

from datetime import date

from formtally.functions.periods import DateRange

TODAY = date(2025, 11, 15)

# The range of a scheduled export run on TODAY: 2019-03-01 to 2025-12-01 (exclusive).
REPORTING_RANGE = DateRange().with_defaults(TODAY)

# A typical request for one quarter.
ONE_QUARTER = DateRange(date(2024, 3, 1), date(2024, 6, 1))

# The quarters of the latest published export: 2023 Q1 to 2025 Q4.
PUBLISHED_RANGE = DateRange(date(2023, 1, 1)).with_defaults(TODAY)
