"""Approximate jobs against their exact counterparts."""

from __future__ import annotations

from pyspark.sql import functions as F

from chordstats.operators import dictionary as D
from chordstats.plans import fragments
from chordstats.sources.tables import read_fragments


def test_voicing_frequency_estimates(spark, sf001):
    est = fragments.approx_voicing_frequency(spark, sf001)
    exact = D.build_dictionary(read_fragments(spark, sf001), 1)
    joined = est.join(exact, "notes", "full_outer").collect()
    assert all(r["est_frequency"] is not None and r["frequency"] is not None for r in joined)
    errors = [abs(r["est_frequency"] - r["frequency"]) / r["frequency"] for r in joined]
    assert all(e <= 0.30 for e in errors)
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert est.join(exact, "notes").filter(est["duration"] != exact["duration"]).count() == 0


def test_distinct_chord_estimate(spark, sf001):
    row = fragments.approx_distinct_chords(spark, sf001).first()
    rows = read_fragments(spark, sf001).filter(F.col("notes").isNotNull())
    exact = rows.select("notes").distinct().count()
    assert abs(row["n_chords"] - exact) <= 0.05 * exact
    assert row["n_rows"] == rows.count()


def test_top_chords(spark, sf001):
    top = fragments.approx_top_chords(spark, sf001).collect()
    totals = (read_fragments(spark, sf001).filter(F.col("notes").isNotNull())
              .groupBy("notes").agg(F.sum("duration").alias("d")))
    ranked = sorted((r["d"] for r in totals.collect()), reverse=True)
    exact = {tuple(r["notes"]): r["d"] for r in totals.collect()}
    assert len(top) == min(20, len(ranked))
    for r in top:
        assert exact[tuple(r["notes"])] >= 0.99 * ranked[19]
        assert abs(r["est_duration"] - exact[tuple(r["notes"])]) <= 0.01 * exact[tuple(r["notes"])]
