import datetime as dt
import math

LINE_SCHEMA = ("line_id bigint, invoice_no string, stock_code string, description string, "
               "quantity bigint, invoice_date timestamp_ntz, unit_price double, "
               "customer_id string, country string, loaded_at timestamp_ntz")

T = dt.datetime


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, expected):
    key = lambda r: repr(tuple(round(x, 4) if isinstance(x, float) else x for x in r))
    g = sorted((tuple(norm(x) for x in r) for r in got), key=key)
    e = sorted((tuple(norm(x) for x in r) for r in expected), key=key)
    if len(g) != len(e):
        return False
    return all(len(x) == len(y) and all(close(a, b) for a, b in zip(x, y)) for x, y in zip(g, e))
