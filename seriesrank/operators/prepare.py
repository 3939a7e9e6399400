"""From raw report lines to one typed row per key and day.

Raw lines carry every field as text, exactly as delivered. The functions here
remove header lines, type the fields, set invalid lines aside, count lines
that were delivered twice only once and sum the lines of one key and day.

Scale notes. Copies of a line and the many partial lines of a hot key are both
collapsed by partial (map-side) aggregation before any shuffle, so neither a
reloaded file nor a key holding a large share of all lines funnels into one
task. The key column stays a grouping key of every aggregate, so a filter or
semi join on the key is pushed by Catalyst down to the file scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesrank.functions.dates import parse_day
from seriesrank.functions.numbers import parse_number

# Text of the date field on a file's header line.
HEADER_DATE_TEXT = "dateRep"

# Columns that identify a delivered line; equal identities are copies.
LINE_IDENTITY = ("source_file", "line_no")

# Into how many parts the lines of one key and day are dealt out, and the column that tells parts apart.
DAY_PARTS = 16
LINE_PART = "__line_no_part"

# Line statuses, in the order in which they are tested.
STATUS_HEADER = "header"
STATUS_NO_COUNTRY = "no_country"
STATUS_BAD_DATE = "bad_date"
STATUS_OK = "ok"


def is_header(date_text: Column | str = "date_rep") -> Column:
    """True on a header line read as data, false on every other line, never null."""
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    return c.eqNullSafe(F.lit(HEADER_DATE_TEXT))


def drop_header_rows(raw: DataFrame, date_col: str = "date_rep") -> DataFrame:
    """Remove every header line read as data, and nothing else.

    A header line is recognised by its date field, so every file's header is
    removed wherever it stands, lines with a null date are kept and repeated
    lines stay repeated.
    """
    return raw.where(~is_header(date_col))


def project_reports(
    raw: DataFrame,
    date_col: str = "date_rep",
    value_col: str = "cases",
    key_col: str = "country",
) -> DataFrame:
    """Keep the date, cases and key fields of raw lines, unchanged, under plain names."""
    return raw.select(
        F.col(date_col).alias("date_text"),
        F.col(value_col).alias("cases_text"),
        F.col(key_col).alias("country"),
    )


def line_status(date_col: str = "date_rep", key_col: str = "country") -> Column:
    """Status of a raw line: ``header``, ``no_country``, ``bad_date`` or ``ok``."""
    return (
        F.when(is_header(date_col), F.lit(STATUS_HEADER))
        .when(F.col(key_col).isNull(), F.lit(STATUS_NO_COUNTRY))
        .when(parse_day(date_col).isNull(), F.lit(STATUS_BAD_DATE))
        .otherwise(F.lit(STATUS_OK))
    )


def validate_reports(
    raw: DataFrame,
    line_identity: Sequence[str] = LINE_IDENTITY,
    date_col: str = "date_rep",
    value_col: str = "cases",
    key_col: str = "country",
) -> DataFrame:
    """Classify each distinct line as usable or not, with the reason.

    One row per line identity with ``status`` (the first that applies of
    header, no_country, bad_date, ok) and ``cases_ok``, false when the cases
    text is null or not a number. A bad cases text does not reject a line.
    """
    return (
        raw.select(
            *line_identity,
            line_status(date_col, key_col).alias("status"),
            parse_number(value_col).isNotNull().alias("cases_ok"),
        )
        .dropDuplicates(list(line_identity))
    )


def write_quarantine(
    raw: DataFrame, path: str, mode: str = "errorifexists", line_identity: Sequence[str] = LINE_IDENTITY
) -> None:
    """Write every distinct line whose status is not ``ok``, whole and with its status, to a table at ``path``."""
    rejected = raw.withColumns({"status": line_status(), "cases_ok": parse_number("cases").isNotNull()}).where(
        F.col("status") != STATUS_OK
    )
    rejected.dropDuplicates(list(line_identity)).write.mode(mode).parquet(path)


def usable_lines(raw: DataFrame) -> DataFrame:
    """The lines whose status is ``ok``, unchanged, ready for ``clean_reports``."""
    return raw.where(line_status() == STATUS_OK)


def typed_lines(
    raw: DataFrame,
    line_identity: Sequence[str] | None = LINE_IDENTITY,
    date_col: str = "date_rep",
    value_col: str = "cases",
    key_col: str = "country",
    tasks: int | None = None,
) -> DataFrame:
    """Valid lines with a typed day and value, each delivered line counted once.

    Header lines, lines with a null key and lines without a valid date are
    dropped. With a ``line_identity``, copies of a line are collapsed by
    grouping on the identity and the key and keeping the first day and value;
    copies are equal in every column, so any one of them will do. ``None``
    keeps every line, for sources such as text files that carry no identity.

    The key is a grouping column, so a filter or semi join on it still reaches
    the file scan. The day is an aggregated value, so the filter on valid days
    stays above the aggregate and each date is parsed once per line. Nearly all
    identities differ, so a task that looked for copies among the lines it
    reads would hold them all: with ``tasks``, lines are first dealt out among
    so many tasks. Copies meet there, and so do the lines of one key and day,
    in up to ``DAY_PARTS`` parts, so that ``clean_reports`` can sum a part
    before it moves again; the column ``LINE_PART`` tells the parts apart. On a
    stream the copies are dropped by a streaming dedupe on the identity
    instead, whose state holds only the identities seen, so that the daily
    sums remain the stream's one aggregation.
    """
    lines = drop_header_rows(raw, date_col).where(F.col(key_col).isNotNull())
    ident = list(line_identity or [])
    typed = lines.select(
        *ident,
        F.col(key_col).alias("country"),
        parse_day(date_col).alias("day"),
        parse_number(value_col).alias("cases"),
    )
    if ident and typed.isStreaming:
        typed = typed.dropDuplicates(ident)
    elif ident:
        part = []
        if tasks:
            of_day = F.pmod(F.hash(*ident), F.lit(DAY_PARTS))
            typed = typed.withColumn(LINE_PART, F.hash("country", "day", of_day)).repartition(tasks, LINE_PART)
            part = [LINE_PART]
        typed = typed.groupBy(*ident, *part, "country").agg(
            F.first("day").alias("day"), F.first("cases").alias("cases")
        )
    return typed.where(F.col("day").isNotNull())


def line_days(raw: DataFrame, date_col: str = "date_rep", key_col: str = "country") -> DataFrame:
    """``(country, day)`` of every line with a key other than a header; ``day`` is null when invalid.

    Enough for first and last report days: ``min`` and ``max`` ignore copies,
    sums and null days, so ranges and intervals can be taken from these lines
    with one partial aggregate and no dedupe.
    """
    lines = drop_header_rows(raw, date_col).where(F.col(key_col).isNotNull())
    return lines.select(F.col(key_col).alias("country"), parse_day(date_col).alias("day"))


def report_days(raw: DataFrame, date_col: str = "date_rep", key_col: str = "country") -> DataFrame:
    """The distinct ``(country, day)`` pairs of the clean reports, without deduplicating lines.

    A pair is in the clean reports exactly when some valid line carries it,
    and copies or sums cannot change that, so the pairs need only a partial
    aggregate by key and day instead of a shuffle of every line by identity.
    """
    valid = line_days(raw, date_col, key_col).where(F.col("day").isNotNull())
    return valid.distinct()


def sum_daily(lines: DataFrame, key: str = "country", day: str = "day", value: str = "cases") -> DataFrame:
    """One row per key and day; the value is the sum of non-null values, null when none."""
    return lines.groupBy(key, day).agg(F.sum(value).alias(value))


def clean_reports(
    raw: DataFrame,
    line_identity: Sequence[str] | None = LINE_IDENTITY,
    date_col: str = "date_rep",
    value_col: str = "cases",
    key_col: str = "country",
    tasks: int | None = None,
) -> DataFrame:
    """Raw report lines to the clean reports ``(country, day, cases)``.

    Header lines are removed, copies of a line count once, lines with a null
    key or an invalid date are dropped and the lines of one key and day are
    summed. Keys are kept byte for byte and negative values stay.

    ``tasks`` fixes among how many tasks the lines are dealt out (see
    ``typed_lines``), and then their sums, each key's to one task. Left to the
    session's number of shuffle partitions, a task's sums would grow with the
    table. A key brings at most ``DAY_PARTS`` sums for each of its days.
    """
    lines = typed_lines(raw, line_identity, date_col, value_col, key_col, tasks)
    if tasks and line_identity:
        parts = lines.groupBy(LINE_PART, "country", "day").agg(F.sum("cases").alias("cases"))
        lines = parts.select("country", "day", "cases").repartition(tasks, "country")
    return sum_daily(lines).select("country", "day", "cases")


def distinct_keys(df: DataFrame, key: str = "country") -> DataFrame:
    """The distinct non-null keys of a table, left as a DataFrame."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def dataset_size(reports: DataFrame, key: str = "country", approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: the number of report rows and of distinct keys among them.

    With ``approximate`` the key count is a HyperLogLog++ estimate with
    relative standard deviation ``rsd``, which needs no shuffle of the keys.
    """
    keys = F.approx_count_distinct(key, rsd) if approximate else F.count_distinct(key)
    return reports.agg(F.count(F.lit(1)).alias("dataset_size"), keys.cast("bigint").alias("country_count"))


def first_keys(df: DataFrame, n: int | None, key: str = "country") -> DataFrame:
    """At most ``n`` keys, the smallest in code-point order, ranked 1 to n.

    ``None`` keeps all keys. Each task keeps only its own ``n`` smallest keys
    before the single final merge, so the merge sees ``n`` rows per task.
    """
    from seriesrank.operators.ordering import top_n

    keys = distinct_keys(df, key)
    if n is None:
        return keys
    return top_n(keys, n, [F.col(key).asc()], rank_col="rank").select("rank", key)


def restrict_keys(df: DataFrame, keys: DataFrame, key: str = "country") -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``, each row at most once; null keys match nothing.

    A left semi join, so a key listed twice does not double rows. The planner
    and adaptive execution choose how to join from measured sizes.
    """
    right = keys.select(key).where(F.col(key).isNotNull())
    return df.join(right, on=key, how="left_semi")


def lines_of_first_keys(
    raw: DataFrame, n: int | None, date_col: str = "date_rep", key_col: str = "country"
) -> DataFrame:
    """Raw lines of the ``n`` smallest keys that have at least one valid line; ``None`` keeps all.

    Keys are chosen after header lines and invalid lines are set aside, so
    header text, null keys and keys with only invalid lines take no slot. The
    choice needs one pass with a partial aggregate per key; the raw lines are
    then restricted to the chosen keys, so that only their lines are
    deduplicated, summed and filled.
    """
    if n is None:
        return raw
    valid = line_days(raw, date_col, key_col).where(F.col("day").isNotNull())
    keys = first_keys(valid, n).select(F.col("country").alias(key_col))
    return restrict_keys(raw, keys, key=key_col)


def select_series(df: DataFrame, key_value, key: str = "country") -> DataFrame:
    """One key's rows, selected by exact equality with ``key_value``."""
    return df.where(F.col(key) == F.lit(key_value))
