"""Scalar column expressions of the trip model.

Each function returns a native Spark ``Column``, so every expression stays
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterbook.functions.schemas import DECIMAL_SQL

# Text that stands for a NULL input inside a trip surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Payment codes and their descriptions; any other code, or NULL, is 'EMPTY'.
PAYMENT_DESCRIPTIONS = (
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c) -> Column:
    """Spark's text form of a value: plain integers, ``2023-01-05 07:08:09``
    times and the shortest exact digits of a double (``1.0E7`` style from
    10^7 up and below 10^-3)."""
    return _col(c).cast("string")


def unique_row_id(*cols) -> Column:
    """Lower-case hex MD5 of the columns' text, concatenated with no
    separator, each NULL read as an empty string.

    With no separator, different inputs can share a digest (zones 1, 23 and
    12, 3), so the digest is a fingerprint, never a key.
    """
    return F.md5(F.concat(*[F.coalesce(as_text(c), F.lit("")) for c in cols]))


def surrogate_key(*cols) -> Column:
    """Trip surrogate key: MD5 of the columns' text joined by ``-``, each NULL
    replaced by a fixed sentinel so that NULL and '' differ."""
    return F.md5(F.concat_ws("-", *[F.coalesce(as_text(c), F.lit(SURROGATE_NULL))
                                    for c in cols]))


def to_int_code(c) -> Column:
    """Convert a code to int: doubles truncate toward zero; NaN and values
    outside the int range become NULL instead of failing."""
    return _col(c).try_cast("int")


def safe_bigint(c) -> Column:
    """Convert an integer code to bigint, NULL on failure."""
    return _col(c).try_cast("bigint")


def round_to_bigint(c) -> Column:
    """Round a double half away from zero, then convert to bigint."""
    return F.round(_col(c)).try_cast("bigint")


def to_numeric(c) -> Column:
    """Convert to decimal(38,9): the double's shortest exact digits, rounded
    half-up to nine places; NaN and infinities become NULL."""
    return _col(c).try_cast(DECIMAL_SQL)


def to_trip_timestamp(c) -> Column:
    """Cast to a wall-clock trip time (``timestamp_ntz``); text that is not a
    time becomes NULL."""
    return _col(c).try_cast("timestamp_ntz")


def payment_type_description(c) -> Column:
    """Describe a payment code; unknown codes and NULL give 'EMPTY'."""
    col = _col(c)
    expr = None
    for code, label in PAYMENT_DESCRIPTIONS:
        expr = (F.when(col == code, label) if expr is None
                else expr.when(col == code, label))
    return expr.otherwise("EMPTY")


def relabel_service_zone(c) -> Column:
    """Replace every case-sensitive ``Boro`` with ``Green``."""
    return F.replace(_col(c), F.lit("Boro"), F.lit("Green"))


def pickup_date(c) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(c))


def pickup_month(c) -> Column:
    """First day of the time's month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def revenue_month(c) -> Column:
    """Midnight of the first day of the time's month, as a wall-clock
    timestamp (no time zone is involved)."""
    return pickup_month(c).cast("timestamp_ntz")


def file_name(c) -> Column:
    """The text of a landing path after its last '/'."""
    return F.substring_index(_col(c), "/", -1)


# Values below this are summed as decimals; eleven orders of magnitude remain for their sum.
EXACT_LIMIT = 1e9


def exact_sum(c) -> Column:
    """Sum of a double column that doesn't depend on the order of its rows.

    Values are summed as decimal(38,18).  Larger ones than money amounts take, which
    that type couldn't hold in any number, are added as doubles.  NaN counts as missing.
    """
    value = F.when(~F.isnan(_col(c)), _col(c))
    exact = F.abs(value) < EXACT_LIMIT
    usual = F.sum(F.when(exact, value).cast("decimal(38,18)")).cast("double")
    large = F.sum(F.when(~exact, value))
    return F.when(usual.isNull() & large.isNull(), None).otherwise(
        F.coalesce(usual, F.lit(0.0)) + F.coalesce(large, F.lit(0.0)))


def exact_avg(c) -> Column:
    """Mean of the values that `exact_sum` adds up."""
    return exact_sum(c) / F.nullif(F.count(F.when(~F.isnan(_col(c)), _col(c))), F.lit(0))
