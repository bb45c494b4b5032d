"""Text forms of records, as Spark column expressions.

Strings go between single quotes verbatim (no escaping, no trimming) and a
NULL prints as ``null``. Doubles use the shortest-round-trip form with at
least one digit after the point, switching to ``d.dddE±n`` at 1e7 and below
1e-3 (``30.0``, ``1.0E7``, ``NaN``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def _text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def shortest_double(value: Column) -> Column:
    """A double as text with the fewest digits that read back as the same double.

    Spark's cast writes too many digits for some doubles in ``E`` form. Where it
    writes 16 or more, or the double is near the smallest one, the digits are
    taken as a whole number and shortened by one more digit, up or down, for as
    long as the result reads back.
    """
    text = value.cast("string")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", "")
    power = F.substring_index(text, "E", -1).try_cast("int") - F.length(digits) + 1
    written = lambda number, power: F.concat(number.cast("string"), F.lit("E"), power.cast("string"))

    def shorter(best: Column, cut: Column) -> Column:
        kept = F.length(digits) - cut
        down = F.substr(digits, F.lit(1), kept).try_cast("long")
        after = F.substr(digits, kept + 1, F.lit(1)) >= "5"
        reads_back = lambda number: F.when(written(number, power + cut).try_cast("double") == F.abs(value), number)
        near, far = F.when(after, down + 1).otherwise(down), F.when(after, down).otherwise(down + 1)
        found = F.when(best["more"], F.coalesce(reads_back(near), reads_back(far)))
        number = F.coalesce(found, best["number"])
        return F.struct(number.alias("number"), F.when(found.isNull(), best["power"]).otherwise(power + cut).alias("power"), found.isNotNull().alias("more"))

    def spelled(best: Column) -> Column:
        all_digits = best["number"].cast("string")
        rest = F.regexp_replace(F.substr(all_digits, F.lit(2)), "0+$", "")
        mantissa = F.concat(F.left(all_digits, F.lit(1)), F.lit("."), F.when(rest == "", "0").otherwise(rest))
        return F.concat(F.when(value < 0, "-").otherwise(""), written(mantissa, best["power"] + F.length(all_digits) - 1))

    whole = F.struct(digits.try_cast("long").alias("number"), power.alias("power"), F.lit(True).alias("more"))
    long = text.contains("E") & ((F.length(text) > 18) | (F.abs(value) < 1e-307))
    return F.when(long, F.aggregate(F.sequence(F.lit(1), F.lit(17)), whole, shorter, spelled)).otherwise(text)


def record_text(type_name: str, fields: list[tuple[str, str, bool]]) -> Column:
    """``Type{a='x', b=1}`` from ``(label, column, quoted)`` triples."""
    parts: list[Column] = [F.lit(type_name + "{")]
    for i, (label, col, quoted) in enumerate(fields):
        sep = ", " if i else ""
        if quoted:
            parts += [F.lit(f"{sep}{label}='"), _text(col), F.lit("'")]
        else:
            parts += [F.lit(f"{sep}{label}="), _text(col)]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def sensor_reading_text(temperature: str = "temperature") -> Column:
    """``SensorReading{id='sensor_1', timestamp=1547718199, temperature=35.8}``."""
    return record_text(
        "SensorReading",
        [("id", "id", True), ("timestamp", "timestamp", False), ("temperature", shortest_double(F.col(temperature)), False)],
    )


def student_text() -> Column:
    """``student{id='1', name='...', age=28, phone='...', adress='...'}`` (field spelt ``adress``)."""
    return record_text(
        "student",
        [
            ("id", "id", True),
            ("name", "name", True),
            ("age", "age", False),
            ("phone", "phone", True),
            ("adress", "address", True),
        ],
    )
