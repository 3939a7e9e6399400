"""Parsing of numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional minus sign, such as 17, -3 or 0.5.
DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_number(text: Column | str) -> Column:
    """The double spelled by ``text``, or null for anything that is not a decimal number.

    Text such as ``n/a``, an empty field or a header word gives null instead
    of failing the query, in ANSI mode as well.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast("double"))
