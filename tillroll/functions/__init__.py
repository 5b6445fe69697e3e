"""Column expressions: pure ``Column -> Column`` building blocks.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never ships rows to Python.
"""

from tillroll.functions.dates import date_layout, parse_calendar_dump, parse_date, resolve_date_column
from tillroll.functions.money import exact_ratio, line_revenue, money_sum
from tillroll.functions.numbers import is_number_text, parse_number_text, parse_whole_number
from tillroll.functions.privacy import mask_contact
from tillroll.functions.text import strip_spaces, title_case

__all__ = [
    "date_layout",
    "exact_ratio",
    "is_number_text",
    "line_revenue",
    "mask_contact",
    "money_sum",
    "parse_calendar_dump",
    "parse_date",
    "parse_number_text",
    "parse_whole_number",
    "resolve_date_column",
    "strip_spaces",
    "title_case",
]
