"""Strict parsers agree with plain-Python versions of the same rules on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revmart.functions.parsing import parse_date, parse_money

WS = " \t\n\r\x0b\x0c"


def money_rule(text: str | None) -> Decimal | None:
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 16 else None


def date_rule(text: str | None) -> dt.date | None:
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


money_text = st.one_of(
    st.text(alphabet="0123456789.-$, ", max_size=12),
    st.builds(lambda a, b, pad: f"{pad}{a}.{b}{pad}", st.integers(-10**9, 10**9),
              st.integers(0, 99999), st.sampled_from(["", " ", "\t"])),
    st.decimals(min_value=-10**6, max_value=10**6, places=4, allow_nan=False).map(str),
    st.builds(lambda a, b: f"{a}.{b}", st.integers(-10**20, 10**20), st.text(alphabet="0123456789", min_size=1, max_size=30)),
)
date_text = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789-/ ", max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(money_text, min_size=50, max_size=200))
def test_parse_money_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_money(F.col("v"))).collect()]
    assert got == [money_rule(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(date_text, min_size=50, max_size=200))
def test_parse_date_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_date(F.col("v"))).collect()]
    assert got == [date_rule(v) for v in values]
