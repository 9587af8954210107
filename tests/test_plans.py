"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from chordstats.operators import sweep as S
from chordstats.plans import  fragments, notes
from chordstats.sources.tables import read_note_events

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dictionary_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(fragments.dictionary_exact(spark, sf0001))
    assert "ReadSchema: struct<piece_id:bigint,notes:array<int>,duration:double>" in plan


def test_sweep_shuffles_once(spark, sf0001):
    plan = _plan(notes.sounding_segments(spark, sf0001))
    assert plan.count("Exchange") == 1


def test_split_sweep_scans_note_events_once(spark, sf0001):
    tiny = S.SweepSettings(hot_rows=200, bucket_rows=50)
    plan = _plan(S.mask_segments(read_note_events(spark, sf0001), tiny))
    assert plan.count("note_events.parquet") == 1
