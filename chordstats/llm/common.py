"""Helpers shared by the text operators: tables, stored intermediates, groups of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from chordstats.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back, which cuts its lineage.

    Lost executors cost nothing but their running tasks, since the files are on shared storage.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def binary_rows(column) -> list:
    """The values of an Arrow binary column as buffers that share the column's memory."""
    return [None if not value.is_valid else value.as_buffer() for value in column]


def spanning_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace edges by a star per connected group: each node with the smallest node it reaches.

    Returns the nodes that are not the smallest of their group, and that smallest node.
    """
    nodes, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = place[:len(left)], place[len(left):]
    parent = np.arange(len(nodes))
    while True:
        top_a, top_b = parent[a], parent[b]
        open_edges = top_a != top_b
        if not open_edges.any():
            break
        top_a, top_b = top_a[open_edges], top_b[open_edges]
        np.minimum.at(parent, np.maximum(top_a, top_b), np.minimum(top_a, top_b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    moved = parent != np.arange(len(nodes))
    return nodes[moved], nodes[parent[moved]]
