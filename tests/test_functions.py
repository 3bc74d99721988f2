"""Column expressions on hand-picked edge cases. The addresses and labels
are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comarca import config as C
from comarca.functions.codes import any_flag, bucketize, floor_or_zero, parent_code, rate_per_thousand, remap_values
from comarca.functions.text import (
    extract_digits,
    mail_domain,
    mail_domain_first_label,
    strict_long,
    trim_white_space,
    white_space_tokens,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, tokens",
    [
        (None, None),
        ("", []),
        (" ", []),
        ("a@x.test", ["a@x.test"]),
        ("a@x.test,  b@y.test", ["a@x.test,", "b@y.test"]),
        ("a@x.test,b@y.test", ["a@x.test,b@y.test"]),
        ("\ta@x.test b@y.test　", ["a@x.test", "b@y.test"]),
        ("a\x1cb\x1dc\x1ed\x1fe", ["a", "b", "c", "d", "e"]),
        ("a b c\u0085d e f g", ["a", "b", "c", "d", "e", "f", "g"]),
        ("s/d", ["s/d"]),
        ("x@y x@y", ["x@y", "x@y"]),
    ],
)
def test_white_space_tokens_split_like_python(spark, text, tokens):
    assert _one(spark, white_space_tokens, text) == tokens
    if text is not None:
        assert text.split() == tokens


@pytest.mark.parametrize(
    "token, revised, first_label",
    [
        ("u@Alfa.test", "alfa", "alfa"),
        ("a@b@c.d", "b@c", "b"),
        ("a@.b@c.d", "c", ""),
        ("x@.host", "", ""),
        ("@host", "host", "host"),
        ("trailing@dot.", "dot", "dot"),
        ("MiXeD@SeRvEr", "server", "server"),
        ("none", "", ""),
    ],
)
def test_mail_domain_rules(spark, token, revised, first_label):
    assert _one(spark, mail_domain, token) == revised
    assert _one(spark, mail_domain_first_label, token) == first_label


def test_trim_and_digits(spark):
    assert _one(spark, trim_white_space, "  Villa　Norte \t") == "Villa　Norte"
    assert _one(spark, extract_digits, "AREA # 06427") == "06427"
    assert _one(spark, extract_digits, "A1B2") == "12"
    assert _one(spark, extract_digits, "AREA") == ""


def test_strict_long_reads_integers_and_fails_on_text(spark):
    df = spark.createDataFrame([("007",), ("-3",), ("+4",), (None,)], "v string")
    assert [r[0] for r in df.select(strict_long(F.col("v"), "count")).collect()] == [7, -3, 4, None]
    bad = spark.createDataFrame([("Casos",)], "v string").select(strict_long(F.col("v"), "head count"))
    with pytest.raises(Exception, match="head count is not integer text: Casos"):
        bad.collect()


def test_codes(spark):
    df = spark.createDataFrame(
        [(0, 94015, 6427010, "1", " ", 2.9), (4, 94008, 2007010, None, "1", None), (5, 100, 94014001, " ", None, float("nan")),
         (12, None, 0, None, None, 100.0), (13, 1, 1, "1", "1", 0.0), (17, 2, 2, None, None, 1.5), (18, 3, 3, None, None, -0.5)],
        "age long, code long, locality long, a string, b string, cap double",
    )
    rows = df.select(
        bucketize(F.col("age"), C.AGE_BANDS).alias("band"),
        remap_values(F.col("code"), C.CENSUS_CODE_FIXES).alias("code"),
        parent_code(F.col("locality")).alias("department"),
        any_flag(["a", "b"], 2).alias("flag"),
        floor_or_zero(F.col("cap")).alias("cap"),
    ).collect()
    assert [r["band"] for r in rows] == ["kindergarten", "kindergarten", "primary", "primary", "secondary", "secondary", None]
    assert [r["code"] for r in rows] == [94014, 94007, 100, None, 1, 2, 3]
    assert [r["department"] for r in rows] == [6427, 2007, 94014, 0, 0, 0, 0]
    assert [r["flag"] for r in rows] == [2, 2, 0, 0, 2, 0, 0]
    assert [r["cap"] for r in rows] == [2, 0, 0, 100, 0, 1, -1]


def test_rate_per_thousand_is_null_on_zero_base(spark):
    df = spark.createDataFrame([(3, 1500), (1, 0), (2, None)], "n long, base long")
    got = [r[0] for r in df.select(rate_per_thousand(F.col("n"), F.col("base"))).collect()]
    assert got == [2.0, None, None]
