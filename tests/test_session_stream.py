"""Delivery sessions of a stream with late rows and a stop, against a walk over all rows in order."""

import random
from datetime import datetime, timedelta

from chordstats.schema import NOTE_EVENTS
from chordstats.streaming.sessions import delivery_sessions, start_delivery_sessions_stream

START = datetime(2024, 1, 1)


def by_walking(rows, gap):
    sessions = []
    for piece, loaded in sorted(rows):
        if sessions and sessions[-1][0] == piece and loaded - sessions[-1][2] <= gap:
            sessions[-1][2:] = loaded, sessions[-1][3] + 1
        else:
            sessions.append([piece, loaded, loaded, 1])
    return sorted(map(tuple, sessions))


def test_late_rows_join_sessions_and_a_stop_loses_nothing(spark, tmp_path):
    rng = random.Random(2)
    first = [(piece, START + timedelta(hours=rng.randrange(24 * 40))) for piece in range(4) for _ in range(25)]
    first += [(9, START), (9, START + timedelta(hours=40)), (8, START), (8, START + timedelta(hours=24))]
    late = [(9, START + timedelta(hours=20)), (9, START + timedelta(hours=20))]
    last = [(7, START + timedelta(days=200)), (7, START + timedelta(days=200, hours=24, microseconds=1))]
    folders = [f"{tmp_path}/{name}" for name in ("landing", "sessions", "checkpoint")]
    arrived = []
    for rows in ([row for row in first if row[1] < START + timedelta(days=25)], late, [row for row in first if row[1] >= START + timedelta(days=25)], last):
        notes = spark.createDataFrame([(piece, 0, 60, 1, 0, 1, loaded) for piece, loaded in rows], NOTE_EVENTS)
        notes.coalesce(1).write.mode("append").parquet(folders[0])
        start_delivery_sessions_stream(spark, *folders).awaitTermination()
        arrived += rows
        found = delivery_sessions(spark, *folders[1:]).collect()
        assert sorted(map(tuple, found)) == by_walking(arrived, timedelta(hours=24))
    assert spark.read.parquet(folders[1]).count() > 10
