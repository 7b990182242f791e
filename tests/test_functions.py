"""Column helpers: JVM split and trim rules, strict number parsing, text formats."""

from pyspark.sql import functions as F

from tidepool.functions import (ascii_words, is_decimal_text, is_int_text, java_double_text, jvm_split,
                                jvm_tokens, strict_int, trim_control, tuple_line)


def col_values(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_word_tokens_follow_jvm_split(spark):
    got = col_values(spark, ["a b,", ",a b", "", ",,,", "a,,b,,", "Straße été", None], jvm_tokens)
    assert got == [["a", "b"], ["", "a", "b"], [""], [], ["a", "b"], ["stra", "e", "t"], None]


def test_full_unicode_lower_case_splits_dotted_capital_i(spark):
    # U+0130 lower-cases to "i" plus a combining dot, which is not a word character.
    assert col_values(spark, ["İstan"], jvm_tokens) == [["i", "stan"]]


def test_single_space_split_keeps_inner_and_leading_empties(spark):
    got = col_values(spark, ["a  b ", " a", "   ", "", "x\ty z"], lambda c: jvm_split(c, " ", " +"))
    assert got == [["a", "", "b"], ["", "a"], [], [""], ["x\ty", "z"]]


def test_ascii_words_are_nonempty_runs(spark):
    assert col_values(spark, ["Hi, there_1!  ", ",,,", "Ünïcode"], ascii_words) == [
        ["hi", "there_1"], [], ["n", "code"]]


def test_trim_control_removes_up_to_space_only(spark):
    got = col_values(spark, [" \t a b \r\n", "　x　", "\x00y\x1f"], trim_control)
    assert got == ["a b", "　x　", "y"]


def test_strict_int(spark):
    vals = ["12", "+5", "-0", "007", " 7", "7 ", "1.0", "2147483647", "2147483648", "-2147483648", "", "12\r", "١٢"]
    assert col_values(spark, vals, strict_int) == [12, 5, 0, 7, None, None, None, 2147483647, None,
                                                   -2147483648, None, None, None]
    assert col_values(spark, vals, is_int_text) == [v is not None for v in
                                                    [12, 5, 0, 7, None, None, None, 1, None, 1, None, None, None]]


def test_decimal_text(spark):
    vals = ["63.76", "-1.5e3", ".5", "5.", "1e7", "n/a", "", " 1.0", "1.0\r", "NaN", "Infinity", "+2"]
    assert col_values(spark, vals, is_decimal_text) == [True, True, True, True, True, False, False, False,
                                                        False, False, False, True]


def test_java_double_text(spark):
    got = col_values(spark, [100.0, 414.56, 9.99e8, 1e7, 0.001, 1e-4, 19.03], java_double_text, "v double")
    assert got == ["100.0", "414.56", "9.99E8", "1.0E7", "0.001", "1.0E-4", "19.03"]


def test_tuple_line(spark):
    df = spark.createDataFrame([(1, "a", None, 2.5)], "a bigint, b string, c string, d double")
    assert df.select(tuple_line("a", "b", "c", "d")).first()[0] == "(1,a,null,2.5)"
