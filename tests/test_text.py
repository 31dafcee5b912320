"""Text standardization laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.functions.text import fold_accents, is_blank, lower_trim, standardize_name, upper_trim
from orderlake.plans.silver import clean_comment


def col_values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_city_standardization_ignores_case_accents_and_spacing(spark):
    composed = "São José"
    combining = "São José"
    variants = [composed, combining, "SÃO  JOSÉ", "  são\tjosé ", "sao jose"]
    assert set(col_values(spark, variants, standardize_name)) == {"sao jose"}


def test_blank_names_become_null(spark):
    assert col_values(spark, ["", "   ", "\t\n", None], standardize_name) == [None, None, None, None]


def test_fold_keeps_plain_text_and_nulls(spark):
    assert col_values(spark, ["abc", None, "ﬁm"], fold_accents) == ["abc", None, "fim"]


def test_codes_are_trimmed_and_cased(spark):
    assert col_values(spark, [" Delivered ", "", "SHIPPED"], lower_trim) == ["delivered", None, "shipped"]
    assert col_values(spark, [" sp ", ""], upper_trim) == ["SP", None]


def test_blank_detection(spark):
    assert col_values(spark, ["", " \t\r\n", "a", " x "], is_blank) == [True, True, False, False]


def test_comment_cleaning_keeps_inner_text(spark):
    df = spark.createDataFrame([("  Ótimo\r\nproduto \"bom\" 👍 \r",), ("\r\n \t",), (None,)], "m string")
    out = [r[0] for r in df.select(clean_comment("m")).collect()]
    assert out == ["Ótimo\nproduto \"bom\" 👍", None, None]
