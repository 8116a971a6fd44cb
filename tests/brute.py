"""Plain pandas versions of the jobs, for comparison on small folders."""

import os

import numpy as np
import pandas as pd


def read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"), dtype_backend="numpy_nullable")


def current_files(manifest):
    m = manifest.copy()
    m["file_name"] = m["source_file"].str.rsplit("/", n=1).str[-1]
    m = m.sort_values(["landed_at", "source_file"])
    cur = m.groupby(["service", "file_name"], dropna=False).tail(1)
    return m, cur


def current_rows(folder, service):
    manifest = read(folder, "landed_files")
    _, cur = current_files(manifest)
    cur = cur[cur["service"] == service][["source_file", "data_month"]]
    trips = read(folder, f"{service}_tripdata")
    return trips.merge(cur, on="source_file", how="inner")


def to_int(series):
    """Truncate toward zero; NaN and out-of-range values become missing."""
    v = pd.to_numeric(series, errors="coerce").astype("float64")
    ok = v.notna() & (v >= -2**31) & (v < 2**31)
    out = pd.Series(pd.NA, index=series.index, dtype="Int64")
    out[ok] = np.trunc(v[ok]).astype("int64")
    return out


def java_text(v):
    """Text of a value as Spark casts it to string."""
    import datetime as dt
    import decimal
    import math
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0 or 1e-3 <= abs(v) < 1e7:
            return repr(v)
        sign, digits, exp = decimal.Decimal(repr(v)).as_tuple()
        power = len(digits) + exp - 1
        digits = "".join(map(str, digits)).rstrip("0") or "0"
        return f"{'-' if sign else ''}{digits[0]}.{digits[1:] or '0'}E{power}"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        text = v.strftime("%Y-%m-%d %H:%M:%S")
        micros = v.microsecond
        return text + (f".{micros:06d}".rstrip("0") if micros else "")
    return str(v)


def md5_concat(values, sep="", null=""):
    import hashlib
    parts = [java_text(v) for v in values]
    return hashlib.md5(sep.join(null if p is None else p for p in parts).encode()).hexdigest()


def organise(df, service):
    """Organised rows: renamed times, int codes, tags, month and digest."""
    prefix = "lpep_" if service == "green" else "tpep_"
    out = df.rename(columns={prefix + "pickup_datetime": "pickup_datetime",
                             prefix + "dropoff_datetime": "dropoff_datetime"}).copy()
    codes = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
             "payment_type"] + (["trip_type"] if service == "green" else [])
    for c in codes:
        out[c] = to_int(out[c])
    out["service_type"] = service
    out["pickup_month"] = out["pickup_datetime"].dt.to_period("M").dt.start_time.dt.date
    cols = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
            "fare_amount", "trip_distance"]

    def pyval(v):
        if v is pd.NA or v is pd.NaT:
            return None
        if isinstance(v, float) and np.isnan(v):
            return v
        return v.item() if hasattr(v, "item") and not isinstance(v, pd.Timestamp) else v
    out["unique_row_id"] = [md5_concat([pyval(v) for v in row])
                            for row in out[cols].astype(object).itertuples(index=False)]
    return out
