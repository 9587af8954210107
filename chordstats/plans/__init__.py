"""The jobs: one function per query, each taking ``(spark, data_dir)`` and returning a DataFrame.

Modules group the jobs by the table they start from: ``catalog`` (pieces), ``notes``
(note_events), ``fragments`` (voicing_fragments), ``shapes`` (classification and roll-ups),
``export`` (class ids, digests, per-class CSV set), ``partials`` (partial_totals) and ``codes``
(shape_codes).  ``harmony``, ``keys``, ``chord_sets``, ``same_music``, ``similar`` and ``passages`` ask musical questions of notes and
fragments.  Upper-case ``*_SQL`` constants beside the jobs state the same results in
DuckDB SQL; the tests compare the two.
"""
