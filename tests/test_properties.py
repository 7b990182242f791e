"""Generated strings: the column helpers agree with plain-Python statements of the
same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.functions import is_int_text, jvm_split, jvm_tokens, strict_int, trim_control

ALPHABET = st.sampled_from(list("ab Z_9,;.-+ \t\r\n") + ["ß", "é", "İ", "中", "😀", "\x00", "　"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def java_split(s: str, sep: str) -> list:
    """String.split(regex): trailing empty strings removed; '' stays ['']."""
    if s == "":
        return [""]
    parts = re.split(sep, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(s: str) -> str:
    return s.strip("".join(chr(i) for i in range(0x21)))


def strict(s: str):
    if re.fullmatch(r"[+-]?[0-9]+", s) and -(2 ** 31) <= int(s) < 2 ** 31:
        return int(s)
    return None


def values(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_split_rules(spark, texts):
    assert values(spark, texts, lambda c: jvm_split(c, " ", " +")) == [java_split(t, " ") for t in texts]
    assert values(spark, texts, jvm_tokens) == [java_split(t.lower(), r"[^A-Za-z0-9_]+") for t in texts]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_trim_and_strict_int(spark, texts):
    assert values(spark, texts, trim_control) == [java_trim(t) for t in texts]
    assert values(spark, texts, strict_int) == [strict(t) for t in texts]
    assert values(spark, texts, is_int_text) == [strict(t) is not None for t in texts]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=-(2 ** 40), max_value=2 ** 40).map(str), min_size=1, max_size=30))
def test_strict_int_on_numbers(spark, texts):
    assert values(spark, texts, strict_int) == [strict(t) for t in texts]
