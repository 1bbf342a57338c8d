"""Generated inputs: text parsing agrees with a plain-Python statement of the same rules."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation, ROUND_HALF_UP, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions.numbers import INT_MAX, INT_MIN, is_number_text, number_value, round_half_away
from footfall.functions.reading_time import parse_reading_time

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def python_number(text):
    if text is None:
        return None, None
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return False, None
    try:
        value = Decimal(t)
    except InvalidOperation:
        return True, None
    if abs(value) >= Decimal(10) ** 20:
        return True, None
    with localcontext() as ctx:
        ctx.prec = 100
        rounded = value.quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return True, int(rounded)


def python_time(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    try:
        return dt.datetime(*(int(g) for g in m.groups()))
    except ValueError:
        return None


number_texts = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.[0-9]{1,6})?([eE][+-]?[0-9]{1,2})? ?\Z"),
    st.text(alphabet="0123456789.eE+- aN", max_size=8),
)

time_texts = st.builds(
    lambda y, mo, d, h, mi, s, pad: (f"{y:04d}-{mo:0{pad}d}-{d:0{pad}d} {h:0{pad}d}:{mi:0{pad}d}:{s:0{pad}d}"),
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), st.sampled_from([1, 2]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(number_texts, min_size=1, max_size=200))
def test_number_texts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = df.select(is_number_text(F.col("x")), round_half_away(number_value(F.col("x")))).collect()
    for text, (ok, value) in zip(texts, got):
        expected_ok, expected_value = python_number(text)
        assert ok == expected_ok, text
        if expected_ok:
            assert (None if value is None else int(value)) == expected_value, text
            if expected_value is not None and INT_MIN <= expected_value <= INT_MAX:
                assert value is not None


@settings(max_examples=5, deadline=None)
@given(st.lists(time_texts, min_size=1, max_size=300))
def test_reading_times(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_reading_time(F.col("x"))).collect()]
    assert got == [python_time(t) for t in texts]
