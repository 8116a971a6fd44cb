import datetime as dt
import decimal
import hashlib
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.functions import columns as C


def _text(v):
    """Spark's text form of the values used below."""
    if v is None:
        return None
    if isinstance(v, float):
        if v == 0 or 1e-3 <= abs(v) < 1e7:
            return repr(v)
        sign, digits, exp = decimal.Decimal(repr(v)).as_tuple()
        digits = "".join(map(str, digits)).rstrip("0") or "0"
        power = len("".join(map(str, decimal.Decimal(repr(v)).as_tuple()[1]))) + exp - 1
        return f"{'-' if sign else ''}{digits[0]}.{digits[1:] or '0'}E{power}"
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def _md5(s):
    return hashlib.md5(s.encode()).hexdigest()


SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
])

ROWS = [
    (1, dt.datetime(2023, 1, 5, 7, 8, 9), dt.datetime(2023, 1, 5, 7, 30), 1, 23, 17.75, 2.5),
    (1, dt.datetime(2023, 1, 5, 7, 8, 9), dt.datetime(2023, 1, 5, 7, 30), 12, 3, 17.75, 2.5),
    (None, None, None, None, None, None, None),
    (2, dt.datetime(2023, 12, 31, 23, 59, 59), None, 264, 999, -70.0, 0.0),
    (2, dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 1, 0, 1), 5, 6, 12500000.0, 0.0001),
]


def test_unique_row_id_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = [r[0] for r in df.select(C.unique_row_id(*SCHEMA.fieldNames())).collect()]
    want = [_md5("".join(_text(v) or "" for v in row)) for row in ROWS]
    assert got == want
    # zones (1, 23) and (12, 3) collide without a separator
    assert got[0] == got[1]
    assert got[2] == "d41d8cd98f00b204e9800998ecf8427e"


def test_surrogate_key_matches_brute_force(spark):
    cols = ["VendorID", "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount"]
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = [r[0] for r in df.select(C.surrogate_key(*cols)).collect()]
    idx = [SCHEMA.fieldNames().index(c) for c in cols]
    want = [_md5("-".join(_text(row[i]) if row[i] is not None else C.SURROGATE_NULL
                          for i in idx)) for row in ROWS]
    assert got == want


def test_int_codes_truncate_and_null_bad_values(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (-1.7,), (float("nan"),), (3e10,), (None,)],
                               "v double")
    got = [r[0] for r in df.select(C.to_int_code("v")).collect()]
    assert got == [1, 2, -1, None, None, None]
    rounded = [r[0] for r in df.select(C.round_to_bigint("v")).collect()]
    assert rounded[:3] == [2, 3, -2]


def test_decimal_conversion_rounds_half_up_to_nine_places(spark):
    df = spark.createDataFrame([(17.75,), (0.1234567895,), (float("nan"),), (None,)], "v double")
    got = [r[0] for r in df.select(C.to_numeric("v")).collect()]
    assert str(got[0]) == "17.750000000"
    assert str(got[1]) == "0.123456790"
    assert got[2] is None and got[3] is None


def test_payment_description_and_relabel(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (4,), (5,), (6,), (7,), (None,)],
                               "p bigint")
    got = [r[0] for r in df.select(C.payment_type_description("p")).collect()]
    assert got == ["EMPTY", "Credit card", "Cash", "No charge", "Dispute", "Unknown",
                   "Voided trip", "EMPTY", "EMPTY"]
    z = spark.createDataFrame([("Boro Zone",), ("boro",), ("Boro Boro",), (None,)], "s string")
    assert [r[0] for r in z.select(C.relabel_service_zone("s")).collect()] == [
        "Green Zone", "boro", "Green Green", None]


def test_month_and_date_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 11, 30, 23, 59, 59),), (None,)],
                               T.StructType([T.StructField("t", T.TimestampNTZType())]))
    row = df.select(C.pickup_month("t").alias("m"), C.revenue_month("t").alias("r"),
                    C.pickup_date("t").alias("d")).collect()
    assert row[0]["m"] == dt.date(2023, 11, 1)
    assert row[0]["r"] == dt.datetime(2023, 11, 1)
    assert row[0]["d"] == dt.date(2023, 11, 30)
    assert row[1]["m"] is None
    assert dict(df.select(C.revenue_month("t").alias("r")).dtypes)["r"] == "timestamp_ntz"


def test_file_name_and_exact_sum(spark):
    df = spark.createDataFrame([("landing/2024-01-01/yellow/a.parquet", 0.1),
                                ("plain.parquet", 0.2), ("x/", None)], "p string, v double")
    names = [r[0] for r in df.select(C.file_name("p")).collect()]
    assert names == ["a.parquet", "plain.parquet", ""]
    total = df.agg(C.exact_sum("v")).first()[0]
    assert math.isclose(total, 0.3, rel_tol=0, abs_tol=1e-15)
    assert total == 0.3


def test_sums_keep_large_and_finely_divided_values(spark):
    def total(*values):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        return df.agg(C.exact_sum("v"), C.exact_avg("v")).first()
    assert tuple(total(1e30, 1.0)) == (1e30, 5e29)
    assert total(*[1.00000000049] * 10)[0] == 10.0000000049
    assert tuple(total(0.1, 0.2, None, math.nan)) == (0.3, 0.15)
    assert tuple(total(None)) == (None, None)


def test_conforming_ignores_the_case_of_names(spark):
    from pyspark.sql import types as T

    from meterbook.operators.conform import conform_schema
    declared = T.StructType([T.StructField("airport_fee", T.DoubleType()), T.StructField("VendorID", T.IntegerType())])
    file = spark.createDataFrame([(1.25, 2, "x")], "Airport_fee double, vendorid bigint, other string")
    row = conform_schema(file, declared)
    assert row.columns == ["airport_fee", "VendorID", "other"] and tuple(row.first()) == (1.25, 2, "x")
