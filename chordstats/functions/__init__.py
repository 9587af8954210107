"""Column expressions over chords, shapes, pitch-class sets and their codes.

All of them are native Spark expressions (higher-order array functions), so they run inside
the JVM and whole-stage code generation, without Python workers.
"""
