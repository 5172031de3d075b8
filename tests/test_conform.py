from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom import model as M
from starloom.functions.conform import conform_field, conform_lines, cut_text

PRICE = M.PRODUCT.field("standard_price")
QTY = M.SALES.field("quantity")
DATE = M.SALES.field("transaction_date")
CID = M.SALES.field("customer_id")


def _run(spark, field, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    v, c = conform_field(F.col("x"), field)
    return [(r["v"], r["c"]) for r in df.select(v.alias("v"), c.alias("c")).collect()]


@pytest.mark.parametrize("text,value,code", [
    ("255", Decimal("255.00"), None),
    ("12.345", Decimal("12.35"), None),
    ("1.005", Decimal("1.01"), None),
    ("-1.005", Decimal("-1.01"), None),
    ("0.004999", Decimal("0.00"), None),
    ("99999999.994", Decimal("99999999.99"), None),
    ("99999999.995", None, "22003"),
    ("123456789", None, "22003"),
    ("1,234.50", None, "22P02"),
    ("NaN", None, "22P02"),
    ("$19.99", None, "22P02"),
    ("", None, "22P02"),
    (" 5", None, "22P02"),
    (None, None, None),            # standard_price is nullable
])
def test_decimal_rounds_half_away_from_zero(spark, text, value, code):
    assert _run(spark, PRICE, [text]) == [(value, code)]


@pytest.mark.parametrize("text,value,code", [
    ("7", 7, None), ("-7", -7, None), ("+7", 7, None),
    ("2147483647", 2147483647, None), ("-2147483648", -2147483648, None),
    ("2147483648", None, "22003"), ("99999999999999999999999", None, "22003"),
    ("1.5", None, "22P02"), ("two", None, "22P02"), ("", None, "22P02"),
    (None, None, "23502"),
])
def test_integer_shapes_and_range(spark, text, value, code):
    assert _run(spark, QTY, [text]) == [(value, code)]


@pytest.mark.parametrize("text,code", [
    ("2024-02-29", None), ("2024-02-30", "22008"), ("2023-13-01", "22008"),
    ("0000-01-01", "22008"), ("2024", "22007"), ("03/15/2024", "22007"),
    ("2024-1-01", "22007"), (None, "23502"),
])
def test_dates(spark, text, code):
    assert _run(spark, DATE, [text])[0][1] == code


def test_text_width_cut_only_for_trailing_spaces(spark):
    got = _run(spark, CID, ["C000000001", "C000000001   ", "C0000000011", "  C00000001",
                            "", None])
    assert got == [("C000000001", None), ("C000000001", None), (None, "22001"),
                   (None, "22001"), ("", None), (None, "23502")]


def test_cut_text_keeps_case_and_inner_spaces(spark):
    df = spark.createDataFrame([("ab  ",), ("a b",), ("abcd ",), ("ABC",)], "x string")
    got = [r[0] for r in df.select(cut_text(F.col("x"), 3)).collect()]
    assert got == ["ab  "[:3], "a b", "abcd ", "ABC"]


def test_first_failure_left_to_right_and_field_count_first(spark):
    rows = [
        (1, 2, "x", "2024-02-30", "C1", "P1", "1.5", "1", "1", None, 8),   # 22P02 first
        (1, 3, "5", "2024-02-30", None, "P1", "1", "1", "1", None, 8),     # 22008 before 23502
        (1, 4, "5", "2024-01-01", "C1", "P1", "1", "1", "1", None, 7),     # short line
        (1, 5, "5", "2024-01-01", "C1", "P1", "1", "1", "1", "CARD", 8),   # valid
    ]
    cols = ["file_id", "line_no", *M.SALES.names, "n_fields"]
    df = spark.createDataFrame(rows, cols)
    out = {r["line_no"]: (r["error_code"], r["error_column"])
           for r in conform_lines(df, M.SALES).collect()}
    assert out == {2: ("22P02", "transaction_id"), 3: ("22008", "transaction_date"),
                   4: ("22P04", None), 5: (None, None)}
