"""Parsing uploaded CSV text that arrives one row per physical line.

The lines of a file are spread over the table, so each line is parsed on
its own with Catalyst string functions (split, trim, a strict number
pattern), and the per-file facts — whether line 1 is a header, and the
file's width, the field count of its first data line — come from one
grouped aggregate by file that is joined back. No file is gathered into a
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain ASCII decimal or scientific number; NaN, inf, units, empty
# fields and a Unicode minus do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed(text: Column) -> Column:
    """Without leading and trailing white space of any kind, tabs included."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _clean_field(f: Column) -> Column:
    return _trimmed(F.regexp_replace(_trimmed(f), r'^"(.*)"$', "$1"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Per line: kind (header, skip, data), the cleaned fields and whether all are numbers."""
    text = _trimmed(F.col("line"))
    fields = F.transform(F.split(text, ","), _clean_field)
    first = F.element_at(fields, 1)
    kind = (F.when((text == "") | text.startswith("#"), F.lit("skip"))
            .when((F.col("line_no") == 1) & first.rlike("^[A-Za-z]"), F.lit("header"))
            .otherwise(F.lit("data")))
    numeric = F.forall(fields, lambda f: f.rlike(NUMBER_PATTERN))
    given = [c for c in ("line_id",) if c in lines.columns]
    return lines.select(*given, "file_name", "line_no", kind.alias("kind"), fields.alias("fields"),
                        F.size(fields).alias("n_fields"), numeric.alias("numeric"))


def file_widths(parsed: DataFrame) -> DataFrame:
    """Width of each file: the field count of its first data line."""
    return (parsed.filter(F.col("kind") == "data").groupBy("file_name")
            .agg(F.min_by("n_fields", "line_no").alias("width")))


def checked_lines(lines: DataFrame, labeled: bool) -> DataFrame:
    """Data lines with their parse status: reason null when accepted."""
    parsed = parsed_lines(lines).filter(F.col("kind") == "data")
    joined = parsed.join(file_widths(parsed), "file_name")
    reason = F.when(F.col("n_fields") != F.col("width"), F.lit("wrong_width"))
    if labeled:
        reason = F.when(F.col("n_fields") < 2, F.lit("too_few_fields")).otherwise(reason)
    reason = F.coalesce(reason, F.when(~F.col("numeric"), F.lit("malformed_field")))
    return joined.withColumn("reason", reason)


def accepted_rows(checked: DataFrame, labeled: bool) -> DataFrame:
    ok = checked.filter(F.col("reason").isNull())
    values = F.transform("fields", lambda f: f.cast("double"))
    if labeled:
        return ok.select("file_name", "line_no",
                         F.slice(values, 1, F.size(values) - 1).alias("features"),
                         F.element_at(values, -1).alias("label"))
    return ok.select("file_name", "line_no", values.alias("features"))


def rejected_lines(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def format_double(c: Column) -> Column:
    """Text that parses back to exactly the same double (Java's round-trip form)."""
    return c.cast("string")


def csv_lines_of(rows: DataFrame, group: str = "dataset_id") -> tuple[DataFrame, DataFrame]:
    """Body lines (features then label) and the header line of each group.

    The header has row_id null and line_no 1; ``numbered`` places the body
    lines after it in row_id order.
    """
    body = rows.select(group, "row_id", F.concat_ws(",", F.transform("features", format_double),
                                                    format_double(F.col("label"))).alias("line"),
                       F.size("features").alias("d"))
    widths = body.groupBy(group).agg(F.max("d").alias("d"))
    header = widths.select(
        group, F.lit(None).cast("bigint").alias("row_id"),
        F.concat_ws(",", F.transform(F.sequence(F.lit(0), F.col("d") - 1),
                                     lambda j: F.concat(F.lit("f"), j.cast("string"))),
                    F.lit("label")).alias("line"),
        F.lit(1).cast("bigint").alias("line_no"))
    return body, header


def numbered(body: DataFrame, header: DataFrame, group: str, positions: DataFrame) -> DataFrame:
    data = body.join(positions, [group, "row_id"]).select(
        group, "row_id", "line", (F.col("position") + 2).cast("bigint").alias("line_no"))
    return header.unionByName(data)

