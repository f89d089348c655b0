import datetime


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows(df_or_rows):
    got = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return [tuple(norm(x) for x in r) for r in got]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def same_rows(a, b) -> bool:
    return sorted(rows(a), key=_key) == sorted(rows(b), key=_key)


def lines_df(spark, values, host="h1", path="/var/log/svc/h1/2026-10-01/app.1.log", shipped=None):
    """Rows shaped like the shipped-lines table, one per value, numbered from 1."""
    schema = "host string, file_path string, line_no bigint, shipped_at timestamp, value string"
    return spark.createDataFrame([(host, path, i + 1, shipped, v) for i, v in enumerate(values)], schema)
