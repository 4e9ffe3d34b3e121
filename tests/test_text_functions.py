import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farecast.config import MISSING_TOKENS
from farecast.functions.text import null_missing_tokens, parse_flag, parse_money, parse_percentage


def _values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_flag_is_true_only_for_lower_case_t(spark):
    got = _values(spark, ["t", "f", "T", "true", "TRUE", " t", "t ", None, "NA", ""], parse_flag)
    assert got == [True, False, False, False, False, False, False, False, False, False]


def test_percentage(spark):
    got = _values(spark, ["57%", "85", "150%", "87.0%", None, "NA", "", "%9%0"], parse_percentage)
    assert got == [0.57, 0.85, 1.5, 0.87, None, None, None, 0.9]


def test_percentage_divides_rather_than_multiplies(spark):
    # 57 / 100 and 57 * 0.01 differ in the last bit.
    assert _values(spark, ["57%"], parse_percentage) == [57 / 100]


# Malformed ratings and prices below are made up for the tests.
@pytest.mark.parametrize("bad", ["abc", "%", "1d", "1_000", "12 %x"])
def test_percentage_that_is_not_a_number_fails(spark, bad):
    with pytest.raises(PySparkException, match="not a number"):
        _values(spark, [bad], parse_percentage)


def test_money(spark):
    got = _values(spark, ["$2,630.00", "$2630", "2,630.00", "$2,630", "$1,325.0", "-$5", None, "N/A"], parse_money)
    assert got == [2630.0, 2630.0, 2630.0, 2630.0, 1325.0, -5.0, None, None]


@pytest.mark.parametrize("bad", ["abc", "$", "$1.2.3", "USD 5"])
def test_money_that_is_not_a_number_fails(spark, bad):
    with pytest.raises(PySparkException, match="not a number"):
        _values(spark, [bad], parse_money)


def test_every_token_becomes_null_and_other_text_is_kept(spark):
    kept = [" NA", "na", "Null ", "n/a ", "Ünïcode  text", "\tx\n", "0"]
    rows = [(i, v, float(i)) for i, v in enumerate([*MISSING_TOKENS, None, *kept])]
    df = spark.createDataFrame(rows, "i int, v string, x double")
    out = null_missing_tokens(df)
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in df.schema.fields]
    got = [r["v"] for r in out.orderBy("i").collect()]
    assert got == [None] * (len(MISSING_TOKENS) + 1) + kept
    twice = null_missing_tokens(out)
    assert sorted(twice.collect()) == sorted(out.collect())
