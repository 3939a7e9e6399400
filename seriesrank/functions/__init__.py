"""Column expressions: parsing and rendering of days and numbers."""

from seriesrank.functions.dates import format_day, parse_day
from seriesrank.functions.numbers import parse_number

__all__ = ["format_day", "parse_day", "parse_number"]
