"""Revenue rules shared by the star and vault models, as Column expressions.

Money is decimal(18,2) throughout, so sums and divisions are exact and a
half-cent tie always rounds away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revmart.functions.parsing import MONEY, col_of, is_blank, parse_money

ANNUAL = "annual"

# Event types of the star fact.
NEW_SUBSCRIPTION = "new_subscription"
TRIAL_CONVERSION = "trial_conversion"
CANCELLATION = "cancellation"
START_EVENTS = (NEW_SUBSCRIPTION, TRIAL_CONVERSION)

# Vault status values and the event types they map to.
VAULT_STATUS_EVENTS = {"active": "activated", "trialing": "trial_start", "cancelled": "cancelled"}


def annual_price(raw_annual: Column | str, monthly: Column | str) -> Column:
    """Stated annual price, or monthly price times 12 when the field is blank.

    The fallback applies to every billing cycle; a stated 0 stays 0 and text
    that is not a number ('TBD', '1,200.00') stays NULL.
    """
    fallback = (col_of(monthly) * F.lit(12)).try_cast(MONEY)
    return F.when(is_blank(raw_annual), fallback).otherwise(parse_money(raw_annual))


def is_annual(cycle: Column | str) -> Column:
    """Exactly 'annual': 'Annual', ' annual' and NULL are not annual."""
    return col_of(cycle) == F.lit(ANNUAL)


def mrr(cycle: Column | str, annual: Column | str, monthly: Column | str) -> Column:
    """Annual price / 12 for annual rows, else the monthly price, in cents."""
    per_month = F.round(col_of(annual) / F.lit(12), 2)
    return F.when(is_annual(cycle), per_month).otherwise(col_of(monthly)).cast(MONEY)


def arr(cycle: Column | str, annual: Column | str) -> Column:
    """The annual price on annual rows, NULL otherwise."""
    return F.when(is_annual(cycle), col_of(annual)).cast(MONEY)


def vault_event_type(status: Column | str) -> Column:
    """Maps vault status to an event type; unknown values pass through."""
    s = col_of(status)
    out = s
    for value, event in reversed(list(VAULT_STATUS_EVENTS.items())):
        out = F.when(s == F.lit(value), F.lit(event)).otherwise(out)
    return out


def hash_key(business_key: Column | str) -> Column:
    """Lower-case hex SHA-256 of the key's UTF-8 bytes, untrimmed."""
    return F.sha2(col_of(business_key), 256)


def hash_diff(*cols: Column | str) -> Column:
    """SHA-256 of the values joined by '|', NULLs skipped, money as 'dd.dd'."""
    return F.sha2(F.concat_ws("|", *[col_of(c).cast("string") for c in cols]), 256)
