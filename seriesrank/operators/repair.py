"""Second readings of report lines: dates from their separate fields, and names close to a known one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesrank.functions.dates import format_day, parse_day
from seriesrank.operators.prepare import LINE_IDENTITY

_SHORT = r"^[0-9]{1,2}\z"
_YEAR = r"^(?!0000)[0-9]{4}\z"


def day_of_parts(day: str = "rep_day", month: str = "rep_month", year: str = "rep_year") -> Column:
    """The date that three text fields name together, or null."""
    shaped = F.col(day).rlike(_SHORT) & F.col(month).rlike(_SHORT) & F.col(year).rlike(_YEAR)
    text = F.concat_ws("-", F.col(year), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(shaped, text.try_cast("date"))


def lines_with_other_dates(raw: DataFrame, line_identity: Sequence[str] = LINE_IDENTITY) -> DataFrame:
    """Every distinct line whose separate fields name another day than its date text, or one where that names none.

    All fields stay as delivered; ``text_day`` and ``day`` are the two readings.
    """
    read = raw.withColumns({"text_day": parse_day("date_rep"), "day": day_of_parts()})
    return read.where("day is not null and not (text_day <=> day)").dropDuplicates(list(line_identity))


def write_repaired_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the lines with all their fields and the repaired date as their date text, ready for cleaning."""
    lines.withColumn("date_rep", format_day("day")).drop("text_day", "day").write.mode(mode).parquet(path)


def nearest_names(names: DataFrame, known: DataFrame, most: int = 2, key: str = "country") -> DataFrame:
    """For each name the closest known one: ``key, suggestion, distance``, both null beyond ``most`` changes.

    A change inserts, deletes or replaces one character. Case and outer spaces do not
    count, and ties go to the known name that sorts first.

    Not every pair is compared. A known name is cut into ``most + 1`` pieces; at
    least one of them is unchanged in any name within ``most`` changes and has moved
    by at most that many places. So names meet on a piece, the known name's length and the piece's number, and
    only those that meet have their distance taken.
    """
    plain = F.trim(F.lower(key))
    pieces = most + 1
    typed = names.select(key).distinct().withColumn("plain", plain).withColumn("size", F.length("plain"))
    spelt = known.select(F.col(key).alias("suggestion"), plain.alias("known_plain")).withColumn("size", F.length("known_plain"))
    spelt = spelt.withColumn("piece_no", F.explode(F.sequence(F.lit(0), F.lit(most))))

    def start(number: Column) -> Column:
        return F.floor(number * F.col("size") / pieces).cast("int")

    number = F.col("piece_no")
    length = start(number + 1) - start(number)
    held = spelt.withColumn("piece", F.substring("known_plain", start(number) + 1, length))
    wanted = (
        typed.withColumnRenamed("size", "own_size")
        .withColumn("size", F.explode(F.sequence(F.greatest(F.col("own_size") - most, F.lit(0)), F.col("own_size") + most)))
        .withColumn("piece_no", F.explode(F.sequence(F.lit(0), F.lit(most))))
        .withColumn("moved", F.explode(F.sequence(F.lit(-most), F.lit(most))))
        .withColumn("at", start(number) + F.col("moved"))
        .where((F.col("at") >= 0) & (F.col("at") + length <= F.col("own_size")))
        .select(key, "plain", "size", "piece_no", F.substring("plain", F.col("at") + 1, length).alias("piece"))
        .distinct()
    )
    met = wanted.join(held, ["size", "piece_no", "piece"]).select(key, "plain", "suggestion", "known_plain").distinct()
    near = met.withColumn("distance", F.levenshtein("plain", "known_plain", most)).where("distance >= 0")
    best = near.groupBy(key).agg(F.min(F.struct("distance", "suggestion")).alias("best"))
    return names.select(key).distinct().join(best, key, "left").select(key, "best.suggestion", "best.distance")
