"""Column expressions that conform raw feed text to declared landing types.

Every expression is a built-in Spark function (regex match, substring,
try_cast, round), so conforming runs inside whole-stage codegen with no Python
in the row path.  For each field the conformer yields the typed value and the
SQLSTATE-style code of the first problem, or null when the field is valid.

Rules:
  * text longer than its width fails 22001 unless the excess is only spaces,
    which are cut; otherwise text is kept exactly;
  * integers are an optional sign and digits; outside 32 bits 22003, any other
    shape 22P02;
  * decimals are an optional sign, digits, and an optional point with digits,
    rounded half away from zero to the declared scale; too many integer digits
    after rounding is 22003, anything else ('', commas, NaN, currency) 22P02;
  * dates are yyyy-MM-dd; a wrong shape is 22007, an impossible day 22008;
  * null in a required column is 23502 ('' is not null for text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import model as M

# \z, not $: that also matches before a final line feed.
INT_SHAPE = r"^[+-]?[0-9]+\z"
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def cut_text(c: Column, width: int) -> Column:
    """Drop trailing spaces beyond ``width``; keep the text otherwise.

    This is the comparison form of a key: 'C000000001  ' becomes 'C000000001'
    for a width of 10, while 'C0000000011' stays as it is (and fails 22001).
    """
    return F.when((F.length(c) > width) & (F.length(F.rtrim(c)) <= width),
                  F.substring(c, 1, width)).otherwise(c)


def _text(c: Column, f: M.Field) -> tuple[Column, Column]:
    too_long = (F.length(c) > f.width) & (F.length(F.rtrim(c)) > f.width)
    code = F.when(too_long, F.lit(M.TOO_LONG))
    value = F.when(~too_long, cut_text(c, f.width))
    return value, code


def _int(c: Column, f: M.Field) -> tuple[Column, Column]:
    shape_ok = c.rlike(INT_SHAPE)
    # With the shape checked, the cast fails only outside the 32-bit range.
    as_int = c.try_cast("int")
    code = (F.when(~shape_ok, F.lit(M.BAD_TEXT))
            .when(as_int.isNull(), F.lit(M.OUT_OF_RANGE)))
    return F.when(shape_ok, as_int), code


def _decimal(c: Column, f: M.Field) -> tuple[Column, Column]:
    shape_ok = c.rlike(DECIMAL_SHAPE)
    # Spark's string-to-decimal cast rounds half away from zero (HALF_UP) to
    # the declared scale and yields null when the rounded value needs more
    # integer digits than the precision allows.
    value = c.try_cast(f.spark_type)
    code = (F.when(~shape_ok, F.lit(M.BAD_TEXT))
            .when(value.isNull(), F.lit(M.OUT_OF_RANGE)))
    return F.when(shape_ok, value), code


def _date(c: Column, f: M.Field) -> tuple[Column, Column]:
    shape_ok = c.rlike(DATE_SHAPE)
    # With the shape checked, the cast fails only for impossible days; it is much
    # faster than parsing by a pattern.
    parsed = c.try_cast("date")
    # Year 0000 does not exist in the calendar the dates are declared in.
    impossible = parsed.isNull() | c.startswith("0000")
    code = (F.when(~shape_ok, F.lit(M.BAD_DATE_FORMAT))
            .when(impossible, F.lit(M.BAD_DATE_VALUE)))
    value = F.when(shape_ok & ~impossible, parsed)
    return value, code


_CONVERTERS = {"text": _text, "int": _int, "decimal": _decimal, "date": _date}


def conform_field(c: Column, f: M.Field) -> tuple[Column, Column]:
    """(typed value, first error code) of one raw field."""
    value, code = _CONVERTERS[f.kind](c, f)
    null_code = F.lit(M.NOT_NULL) if f.required else F.lit(None).cast("string")
    code = F.when(c.isNull(), null_code).otherwise(code)
    value = F.when(c.isNotNull(), value)
    return value.cast(f.spark_type), code


def conform_lines(lines: DataFrame, spec: M.FeedSpec, keep_raw: bool = False) -> DataFrame:
    """Type every stored line of a feed and name its first failure.

    Returns file_id, line_no, n_fields, the typed fields (null where a field
    failed), ``error_code`` and ``error_column`` (both null for a valid line)
    and, with ``keep_raw``, the raw text of each field as ``raw_<name>``.
    A field count other than the declared one fails the line with 22P04
    before any field is looked at.
    """
    bad_count = F.col("n_fields") != F.lit(len(spec.fields))
    # Each field's value and code is computed once in a first projection; the
    # line-level columns then refer to those results instead of repeating the
    # conversion expressions.
    per_field = []
    for f in spec.fields:
        v, code = conform_field(F.col(f.name), f)
        per_field += [v.alias(f"_v_{f.name}"), code.alias(f"_e_{f.name}")]
    raw = [F.col(n).alias(f"raw_{n}") for n in spec.names] if keep_raw else []
    step = lines.select("file_id", "line_no", "n_fields", bad_count.alias("_bad_count"),
                        *per_field, *raw)
    first_code = F.coalesce(*[F.col(f"_e_{n}") for n in spec.names])
    first_column = F.coalesce(*[F.when(F.col(f"_e_{n}").isNotNull(), F.lit(n))
                                for n in spec.names])
    error_code = F.when(F.col("_bad_count"), F.lit(M.BAD_FIELD_COUNT)).otherwise(first_code)
    error_column = F.when(F.col("_bad_count"), F.lit(None).cast("string")).otherwise(first_column)
    return step.select("file_id", "line_no", "n_fields",
                       *[F.col(f"_v_{n}").alias(n) for n in spec.names],
                       error_code.alias("error_code"), error_column.alias("error_column"),
                       *[F.col(f"raw_{n}") for n in spec.names if keep_raw])


def key_text(spec: M.FeedSpec) -> Column:
    """The landing key of a stored line as comparable text (after the width cut)."""
    f = spec.field(spec.key)
    c = F.col(f.name)
    return cut_text(c, f.width) if f.kind == "text" else c
