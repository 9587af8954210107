"""Structured Streaming jobs that keep results current while input keeps arriving.

- ``quarantine``: broken note rows go to a quarantine sink as they arrive (exactly-once file sink).
- ``dictionary``: voicing dictionaries of fragment files or note events, from tables that only grow; late
  rows revise their piece, and a fragment written anew replaces its earlier rows.
- ``sessions``: in which sessions the notes of each piece are delivered, with a watermark for late rows.
"""
