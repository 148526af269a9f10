"""Building small catalogues and comparing results in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinespark import schema as S


def catalog_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A catalogue DataFrame from partial rows; missing columns are null.
    ``collection`` (an id) fills the collection struct and its name."""
    full = []
    for r in rows:
        r = dict(r)
        coll = r.pop("collection", None)
        if coll is not None:
            r["belongs_to_collection"] = {
                "id": coll,
                "name": f"Collection {coll}",
                "poster_path": None,
                "backdrop_path": None,
            }
            r["name_collection"] = f"Collection {coll}"
        full.append(tuple(r.get(c) for c in S.CATALOG_COLUMNS))
    return spark.createDataFrame(full, S.CATALOG)


# The golden catalogue: each row tests one rule of the recommendations.
GOLDEN = [
    dict(id=1, title="Anchor", genres_name=["Action", "Drama"], popularity=12.0, vote_average=8.3, collection=7),
    dict(id=2, title="All Three", genres_name=["Drama"], popularity=12.0, vote_average=8.0),
    dict(id=3, title="Low Edges", genres_name=["Comedy"], popularity=9.6, vote_average=7.3),
    dict(id=4, title="High Edges", genres_name=["Comedy"], popularity=14.4, vote_average=9.3),
    dict(id=5, title="Just Below", genres_name=["Action"], popularity=9.599, vote_average=7.299),
    dict(id=6, title="Just Above", genres_name=["Action"], popularity=14.401, vote_average=9.301),
    dict(id=7, title="Two Genres", genres_name=["Action", "Drama"], popularity=90.0, vote_average=2.0),
    dict(id=8, title="Anchor", genres_name=["Action"], popularity=12.0, vote_average=8.3),
    dict(id=9, title="Sequel", genres_name=["Action"], popularity=50.0, vote_average=3.0, collection=7),
    dict(id=10, title="No Genres", genres_name=None, popularity=11.0, vote_average=8.0),
    dict(id=11, title=None, genres_name=["Drama"], popularity=13.0, vote_average=None),
    dict(id=12, title="anchor", genres_name=["Action"], popularity=12.5, vote_average=8.5, collection=7),
    dict(id=13, title="Blank", genres_name=[], popularity=None, vote_average=None),
    dict(id=14, title="Unrated", genres_name=["Horror"], popularity=0.0, vote_average=0.0),
    dict(id=15, title="Loner", genres_name=["Western"], popularity=500.0, vote_average=5.0),
]


def golden_catalog(spark: SparkSession) -> DataFrame:
    return catalog_rows(spark, GOLDEN)


def id_scores(df: DataFrame) -> list[tuple[int, int]]:
    """(id, score) in rank order."""
    return [(r["id"], r["score"]) for r in df.orderBy("seed_id", "rank").collect()]


def duck(tables: dict[str, str], sql: str):
    """Run DuckDB ``sql`` with each table path registered as a view."""
    import duckdb

    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    # Through Arrow, which keeps nulls inside lists (pandas conversion does not).
    table = con.execute(sql).to_arrow_table()
    return table.to_pandas()


def _canon_value(v):
    import datetime as dt
    import math

    import numpy as np
    import pandas as pd

    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        # Nullable integer columns arrive as floats from pandas.
        return int(v) if float(v).is_integer() else round(float(v), 6)
    if isinstance(v, np.integer | int) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _canon_value(v.item())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_canon_value(x) for x in v)
    if v is pd.NA:
        return None
    return v


def canon(frame) -> list[tuple]:
    """Rows of a pandas frame as comparable tuples, sorted."""
    rows = [tuple(_canon_value(v) for v in row) for row in frame.itertuples(index=False)]
    return sorted(rows, key=repr)
