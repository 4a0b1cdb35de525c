"""Order-insensitive comparison of query results with float tolerance."""

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, con, sql, ordered=False):
    """The Spark DataFrame ``df`` has the columns and rows of ``sql`` run on DuckDB."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    got = df.collect()
    assert df.columns == cols
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        assert normalised(got) == normalised(expected)
