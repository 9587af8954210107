"""chordstats: corpus-scale statistics of simultaneously sounding notes on Spark.

The package reads note-event tables of a symbolic music corpus, cuts every piece into
segments of constant sounding pitch set, aggregates them into a dictionary of chords
(distinct note combinations with total ticks and number of pieces), classifies them by
bass, shape and pitch-class set, and exports compact codes.

Layout
- ``sources``    fixed-schema readers and writers (parquet, CSV, partitioned CSV sets)
- ``functions``  column expressions: names, classes, class ids, digests, playability
- ``operators``  DataFrame operators: the sweep, dictionaries, staged merges, ranking
- ``plans``      the jobs, one function per query, taking ``(spark, data_dir)``
- ``streaming``  Structured Streaming jobs that keep results current
"""

__all__ = ["session"]
