"""Names, classes, class ids, digests, playability and melody tests on hand-built rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chordstats.functions import codes as C

# (rel, cls, pcid, digest, exact decode, as-written decode, playable exact, playable as written, melodic)
CASES = [
    ([0, 4, 7], [0, 4, 7], 144, "43", [0, 4, 7], [0, 2, 3], True, True, False),
    ([0, 1, 2], [0, 1, 2], 1536, "11", [0, 1, 2], [0, -1, -2], True, False, False),
    ([0, 10, 20, 30], [0, 6, 8, 10], 42, "000", [0, 10, 20, 30], [0, 8, 16, 24], True, True, False),
    ([0, 18, 36], [0, 6], 32, "HH", [0, 18, 36], [0, 16, 32], False, True, False),
    ([0, 66, 67], [0, 6, 7], 48, "~1", [0, 66, 67], [0, 64, 63], True, False, False),
    ([0, 67, 70], [0, 7, 10], 18, None, None, None, None, None, False),
    ([0, 7, 12, 40], [0, 4, 7], 144, "75R", [0, 7, 12, 40], [0, 5, 8, 34], True, True, True),
    ([0, 7, 16, 40], [0, 4, 7], 144, "79N", [0, 7, 16, 40], [0, 5, 12, 34], True, True, False),
    ([0], [0], 0, "", [0], [0], True, True, False),
]


def test_codes_hand_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "rel array<bigint>")
    out = df.select(
        "rel",
        C.pitch_classes("rel").alias("cls"),
        C.class_id(C.pitch_classes("rel")).alias("pcid"),
        C.digest("rel").alias("digest"),
    ).select("*", C.decode_digest("digest").alias("exact"),
             C.decode_digest("digest", "as_written").alias("written"),
             C.melodic("rel").alias("melodic"))
    out = out.select("*", C.playable("exact").alias("p_exact"), C.playable("written").alias("p_written"))
    got = {tuple(r["rel"]): r for r in out.collect()}
    for rel, cls, pcid, digest, exact, written, p_exact, p_written, mel in CASES:
        r = got[tuple(rel)]
        assert list(r["cls"]) == cls
        assert r["pcid"] == pcid
        assert r["digest"] == digest
        assert (list(r["exact"]) if r["exact"] is not None else None) == exact
        assert (list(r["written"]) if r["written"] is not None else None) == written
        assert r["p_exact"] == p_exact
        assert r["p_written"] == p_written
        assert r["melodic"] == mel


def test_note_names(spark):
    df = spark.createDataFrame([([0, 11, 12, 60, 61],)], "n array<int>")
    assert df.select(C.note_names("n")).first()[0] == "C B C1 C5 Db5"


def test_bad_order_and_bad_class_stop_the_job(spark):
    with pytest.raises(Exception, match="ascending"):
        spark.createDataFrame([([0, 4, 4],)], "r array<bigint>").select(C.digest("r")).collect()
    with pytest.raises(Exception, match="0..11"):
        spark.createDataFrame([([0, 12],)], "c array<bigint>").select(C.class_id("c")).collect()


def test_readability(spark):
    # made-up digests with letters outside the alphabet
    rows = [("43", True), ("", True), ("4!", False), ("é1", False), ("4 3", False), ("4,3", False),
            ("-._~", True), ("43\n", False)]
    df = spark.createDataFrame(rows, "d string, want boolean")
    for r in df.select("want", C.digest_readable("d").alias("ok"), C.decode_digest("d").alias("rel")).collect():
        assert r["ok"] == r["want"]
        assert (r["rel"] is None) == (not r["want"])


def _python_classes(pcid):
    return [0] + [c for c in range(1, 12) if pcid & (1 << (11 - c))]


def test_class_ids_round_trip_over_all_ids(spark):
    df = spark.range(-1, 2049).select(C.classes_of_id("id").alias("cls"), "id")
    back = df.select("id", "cls", C.class_id(_or_empty("cls")).alias("again")).collect()
    for r in back:
        if 0 <= r["id"] <= 2047:
            assert list(r["cls"]) == _python_classes(r["id"])
            assert r["again"] == r["id"]
        else:
            assert r["cls"] is None


def _or_empty(c):
    from pyspark.sql import functions as F
    return F.coalesce(F.col(c), F.array().cast("array<bigint>"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=66), min_size=0, max_size=9))
def test_digest_round_trip(spark, gaps):
    rel = [0]
    for g in gaps:
        rel.append(rel[-1] + g)
    row = spark.createDataFrame([(rel,)], "rel array<bigint>") \
        .select(C.digest("rel").alias("d")).select("d", C.decode_digest("d").alias("back")).first()
    assert len(row["d"]) == len(gaps)
    assert list(row["back"]) == rel


def test_first_gap_without_a_letter_decides(spark):
    shape = "r array<bigint>"
    assert spark.createDataFrame([([0, 70, 70],)], shape).select(C.digest("r")).first()[0] is None
    assert spark.createDataFrame([([0, 80, 40, 43],)], shape).select(C.digest("r")).first()[0] is None
    with pytest.raises(Exception, match="ascending"):
        spark.createDataFrame([([0, 0, 70],)], shape).select(C.digest("r")).collect()
