"""Strict parsers and revenue rules on hand-built odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revmart.functions.parsing import money, parse_date, parse_int, parse_money, parse_timestamp
from revmart.functions.revenue import annual_price, arr, hash_diff, mrr, vault_event_type
from revmart.plans import star


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("79.00", Decimal("79.00")), ("79", Decimal("79.00")), (" 49.5 ", Decimal("49.50")),
    ("-3.005", Decimal("-3.01")), ("0.005", Decimal("0.01")), ("12.344999", Decimal("12.34")),
    ("$49.00", None), ("n/a", None), ("1,200.00", None), ("TBD", None), ("", None), ("   ", None),
    ("1.", None), (".5", None), ("+5", None), (None, None),
])
def test_parse_money(spark, text, expected):
    assert one(spark, parse_money, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-02-29", dt.date(2024, 2, 29)), (" 2024-01-15", dt.date(2024, 1, 15)),
    ("2023-02-29", None), ("2024/01/15", None), ("2024-1-5", None), ("", None), ("20240115", None),
])
def test_parse_date(spark, text, expected):
    assert one(spark, parse_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-01-15 10:20:30", dt.datetime(2024, 1, 15, 10, 20, 30)),
    (" 2024-01-15 23:59:59", dt.datetime(2024, 1, 15, 23, 59, 59)),
    ("2024-01-15 24:00:00", None), ("2024-01-15 10:20:60", None), ("2024-02-30 10:00:00", None),
    ("2024-01-15T10:20:30", None), ("2024-01-15", None),
])
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("50", 50), (" 5000 ", 5000), ("-2", -2), ("unlimited", None), ("2147483648", None), ("5.0", None),
])
def test_parse_int(spark, text, expected):
    assert one(spark, parse_int, text) == expected


def test_annual_fallback_and_mrr(spark):
    rows = [
        # (cycle, raw annual, monthly) -> (annual, mrr, arr)
        ("annual", "", "10.00"), ("annual", "   ", "10.00"), ("annual", "0", "10.00"),
        ("annual", "TBD", "10.00"), ("monthly", "", "19.00"), (None, "", "19.00"),
        ("annual", "100.02", "8.00"), ("annual", "1,200.00", "100.00"), ("Annual", "120.00", "9.99"),
    ]
    df = spark.createDataFrame(rows, "cycle string, raw string, monthly string").select(
        "cycle", parse_money("monthly").alias("m"), annual_price("raw", parse_money("monthly")).alias("a")
    ).select(F.col("a"), mrr("cycle", "a", "m").alias("mrr"), arr("cycle", "a").alias("arr"))
    got = [tuple(r) for r in df.collect()]
    D = Decimal
    assert got == [
        (D("120.00"), D("10.00"), D("120.00")), (D("120.00"), D("10.00"), D("120.00")),
        (D("0.00"), D("0.00"), D("0.00")), (None, None, None),
        (D("228.00"), D("19.00"), None), (D("228.00"), D("19.00"), None),
        (D("100.02"), D("8.34"), D("100.02")), (None, None, None), (D("120.00"), D("9.99"), None),
    ]


def test_vault_event_type_and_hash_diff(spark):
    df = spark.createDataFrame(
        [("active",), ("trialing",), ("cancelled",), ("paused",), ("Active",), (None,)], "s string"
    )
    assert [r[0] for r in df.select(vault_event_type("s")).collect()] == [
        "activated", "trial_start", "cancelled", "paused", "Active", None]
    h = spark.createDataFrame([("active", Decimal("99.00"), "annual", None)],
                              "s string, m decimal(18,2), c string, a decimal(18,2)")
    import hashlib
    assert h.select(hash_diff("s", "m", "c", "a")).first()[0] == hashlib.sha256(b"active|99.00|annual").hexdigest()


def test_blank_as_text_staging_keeps_text(spark):
    raw = spark.createDataFrame(
        [("", "cus_1", "plan_a", "active", "monthly", "", "", "", "", "", "", "", "")],
        ",".join(f"{c} string" for c in [
            "id", "customer_id", "plan_id", "status", "billing_cycle", "monthly_price_usd", "annual_price_usd",
            "start_date", "cancelled_date", "trial_start_date", "trial_end_date", "created_at", "updated_at"]),
    )
    row = star.stg_billing_subscriptions(raw, "2025-01-01 00:00:00", blank_as_null=False).first()
    assert row.subscription_id == "" and row.monthly_price_usd == Decimal("0.00")
    assert row.annual_price_usd == Decimal("0.00") and row.cancelled_date == ""


def test_money_text_of_any_length_never_fails(spark):
    texts = [sign + "9" * n + tail for n in range(14, 61) for sign in ("", "-") for tail in ("", ".004", ".5")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_money("t").alias("m")).collect()
    for t, m in rows:
        assert (m is None) == (len(t.lstrip("-").split(".")[0]) > 16), t
    assert one(spark, parse_money, "0" * 40 + "7.5") == Decimal("7.50")
    assert one(spark, parse_money, "49.00\n") == Decimal("49.00")
    assert one(spark, parse_money, "49.00\u0085") is None and one(spark, parse_money, "49.00\u2028") is None


def test_amounts_out_of_range_are_null(spark):
    row = spark.sql("SELECT 1e17D AS a, 1e300D AS b, 12.345D AS c").select(*[money(c).alias(c) for c in "abc"]).first()
    assert row.a is None and row.b is None and row.c == Decimal("12.35")
    assert one(spark, lambda v: annual_price(F.lit(""), v), Decimal("9999999999999999.00"), "v decimal(18,2)") is None
