"""Helpers: compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ["pieces", "note_events", "voicing_fragments", "partial_totals", "shape_codes", "tempo_events"]


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ")
    return v


def rows(records, cols):
    """Rows as tuples, in an order that looks at fractional numbers last."""
    def order(row):
        return repr([v for v in row if not isinstance(v, float)]), [v for v in row if isinstance(v, float)]
    return sorted((tuple(norm(r[c]) for c in cols) for r in records), key=order)


def same(a, b) -> bool:
    """Equal rows, where sums of fractions may differ in their last digits."""
    return all(math.isclose(x, y, rel_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
               for x, y in zip(a, b, strict=True))


def spark_rows(df):
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols)


def duck_rows(sql: str, data_dir: str, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert sorted(names) == sorted(cols), (names, cols)
    return rows([dict(zip(names, r)) for r in cur.fetchall()], cols)


def assert_same(df, sql: str, data_dir: str):
    cols, got = spark_rows(df)
    want = duck_rows(sql, data_dir, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert [pair for pair in zip(got, want) if not same(*pair)] == []


def notes_frame(spark, rows_):
    """Note events from (piece, track, pitch, start, end) tuples."""
    schema = ("piece_id bigint, track int, pitch int, velocity int, start_tick bigint, "
              "end_tick bigint, loaded_at timestamp")
    return spark.createDataFrame([(p, t, pi, 64, s, e, None) for p, t, pi, s, e in rows_], schema)


def chords(piece, *played):
    """Note rows of chords given as (pitches, start, end)."""
    return [(piece, 0, pitch, start, end) for pitches, start, end in played for pitch in pitches]


def pieces(spark, rows):
    """Catalog rows from (piece, ticks per quarter, batch) tuples."""
    schema = ("piece_id bigint, path string, collection string, ticks_per_quarter int, n_tracks int, "
              "size_bytes bigint, status string, error string, ingested_at timestamp, batch_id int")
    return spark.createDataFrame([(i, f"{i}.mid", "c", tpq, 1, 1, "ok", None, None, batch) for i, tpq, batch in rows], schema)
