"""Removal of lines that several documents share, with an index from which documents can be taken back.

The index has three tables.  ``holders`` says which document has which line, ``counts`` holds
exact reference counts as changes that add up, and ``filters`` holds cuckoo filters of all
counted lines, cut into shards by line.  A line that the filters do not know is new for certain,
so exact counts are only added up for lines that a filter knew or that came in several documents
at once.  Where a filter is wrong, the counts decide, and the line is put into a filter as well.

Every addition makes a new generation of filters, and a count notes the generation that took its line
in.  Taking documents back lowers the counts and deletes lines without holders from just that filter,
and lines that were dropped for their sake return.  ``merged`` makes one generation of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import binary_rows, stored, table
from chordstats.llm.cuckoo import CuckooFilter

LEAST_POINTS = 10
SHARDS = 256
_SPACES = b" \t\n\r\x0b\x0c"


def line_key(line: bytes, least_points: int = LEAST_POINTS) -> bytes | None:
    """Digest of a line without outer white space and with A-Z lowered; None if it is too short to count."""
    line = line.strip(_SPACES).lower()
    if len(line) < least_points or len(line) < 4 * least_points and len(line.decode(errors="replace")) < least_points:
        return None
    return blake2b(line, digest_size=16).digest()


def _holders(documents: DataFrame, least_points: int) -> DataFrame:
    """``line, doc_id`` for each distinct line of each document that is long enough."""
    def run(batches):
        for batch in batches:
            lines, rows = [], []
            for row, text in enumerate(binary_rows(batch.column(1))):
                if text is not None:
                    keys = {line_key(line, least_points) for line in text.to_pybytes().split(b"\n")} - {None}
                    lines += keys
                    rows += [row] * len(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.binary()), batch.column(0).take(pa.array(rows, pa.int64()))], ["line", "doc_id"])

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "line binary, doc_id long")


def _digests(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


_VISITED = pa.schema([("shard", pa.int64()), ("generation", pa.int64()), ("line", pa.binary()), ("known", pa.bool_()),
                      ("filter", pa.binary())])


def _visit_filters(task: str):
    """Take sorted lines through the filters of their shard, which arrive before them.

    ``find`` notes which lines a filter knows, ``delete`` takes lines out of the filter of their
    generation, and ``insert`` puts lines into a new filter.  Only the filters are held in memory.
    """
    def run(batches):
        shard, filters = None, {}

        def finished():
            for generation, data in filters.items() if task != "find" else ():
                yield pa.RecordBatch.from_pylist(
                    [{"shard": shard, "generation": generation, "filter": data.to_bytes()}], _VISITED)

        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = np.flatnonzero(np.diff(shards)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(shards)], strict=True):
                rows = batch.slice(start, end - start)
                if not len(rows):
                    continue
                if shards[start] != shard:
                    yield from finished()
                    shard, filters = int(shards[start]), {}
                is_line = np.array(rows.column("line").is_valid())
                for generation, data in zip(*(rows.column(name).filter(pa.array(~is_line)).to_pylist()
                                              for name in ("generation", "filter")), strict=True):
                    filters[generation] = CuckooFilter.from_bytes(data)
                rows = rows.filter(pa.array(is_line))
                if not len(rows):
                    continue
                digests, generations = _digests(rows.column("line")), rows.column("generation").to_numpy()
                if task == "insert":
                    if not filters:
                        filters[int(generations[0])] = CuckooFilter.for_digests(rows.column("size")[0].as_py())
                    filters[int(generations[0])].insert(digests)
                elif task == "delete":
                    for generation in np.unique(generations).tolist():
                        filters[generation].delete(digests[generations == generation])
                else:
                    known = np.zeros(len(digests), bool)
                    for seen in filters.values():
                        known[~known] = seen.contains(digests[~known])
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("shard"), rows.column("generation"), rows.column("line"), pa.array(known),
                         pa.nulls(len(rows), pa.binary())], schema=_VISITED)
        if shard is not None:
            yield from finished()

    return run


_TABLES = ("holders", "counts", "filters")


@dataclass(frozen=True)
class LineIndex:
    """Lines of a set of documents; every change gives a new index and leaves the old one as it was."""

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    least_points: int
    generations: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, shards: int = SHARDS, least_points: int = LEAST_POINTS) -> LineIndex:
        """An index without documents.  A shard's filter takes two to four bytes per line, in one task's memory."""
        return cls(spark.createDataFrame([], "line binary, doc_id long, change int"),
                   spark.createDataFrame([], "line binary, documents long, known boolean, generation long"),
                   spark.createDataFrame([], "shard long, generation long, filter binary"), shards, least_points)

    def _through_filters(self, lines: DataFrame, task: str) -> DataFrame:
        """Visit the filters with ``line, generation``."""
        sharded = lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(self.shards).cast("long")))
        sizes = F.broadcast(sharded.groupBy("shard").agg(F.count("*").alias("size")))
        rows = sharded.join(sizes, "shard").select("shard", F.lit(1).alias("turn"), "generation", "line", "size",
                                                   F.lit(None).cast("binary").alias("filter"))
        if task != "insert":
            rows = self.filters.select("shard", F.lit(0).alias("turn"), "generation", F.lit(None).cast("binary").alias("line"),
                                       F.lit(0).cast("long").alias("size"), "filter").union(rows)
        ordered = rows.repartition("shard").sortWithinPartitions("shard", "turn")
        return stored(ordered.mapInArrow(
            _visit_filters(task), "shard long, generation long, line binary, known boolean, filter binary"), "line_filters")

    def _held(self, lines: DataFrame) -> DataFrame:
        """``line, documents, generation`` of those of ``lines`` that documents hold, by the exact counts."""
        return self.counts.join(lines, "line", "left_semi").groupBy("line").agg(
            F.sum("documents").alias("documents"), F.max("generation").alias("generation"))

    def add(self, documents: DataFrame) -> LineIndex:
        """Add documents that the index does not hold yet."""
        holders = stored(_holders(documents, self.least_points), "line_holders")
        lines = holders.groupBy("line").agg(F.countDistinct("doc_id").alias("documents"))
        generation = F.lit(self.generations).cast("long")
        if self.generations:
            lines = stored(lines, "new_lines")
            seen = self._through_filters(lines.select("line", generation.alias("generation")), "find").where("known").select("line")
            held = self._held(seen).where("documents > 0").select("line", F.lit(True).alias("known"))
            lines = lines.join(held, "line", "left").withColumn("known", F.coalesce("known", F.lit(False)))
        else:
            lines = lines.withColumn("known", F.lit(False))
        counts = stored(lines.withColumn("generation", F.when(~F.col("known"), generation)), "line_counts")
        filters = self._through_filters(counts.where("not known").select("line", "generation"), "insert")
        return LineIndex(
            self.holders.union(holders.withColumn("change", F.lit(1))), self.counts.union(counts),
            self.filters.union(filters.select("shard", "generation", "filter")),
            self.shards, self.least_points, self.generations + 1)

    def remove(self, documents: DataFrame) -> LineIndex:
        """Take back documents that were added with the same text."""
        holders = stored(_holders(documents, self.least_points), "line_holders")
        lines = stored(holders.groupBy("line").agg((-F.countDistinct("doc_id")).alias("documents")), "removed_lines")
        less = lines.select("line", "documents", F.lit(True).alias("known"), F.lit(None).cast("long").alias("generation"))
        changed = replace(self, counts=self.counts.union(less), holders=self.holders.union(holders.withColumn("change", F.lit(-1))))
        gone = changed._held(lines.select("line")).where("documents = 0").select("line", "generation")
        filters = self._through_filters(gone, "delete").select("shard", "generation", "filter")
        return replace(changed, filters=filters)

    def merged(self) -> LineIndex:
        """The same lines with one row per line and holder, and one filter per shard."""
        holders = stored(self.holders.groupBy("line", "doc_id").agg(F.sum("change").cast("int").alias("change")).where("change > 0"),
                         "line_holders")
        counts = stored(self.counts.groupBy("line").agg(F.sum("documents").alias("documents")).where("documents > 0").select(
            "line", "documents", F.lit(False).alias("known"), F.lit(0).cast("long").alias("generation")), "line_counts")
        filters = self._through_filters(counts.select("line", "generation"), "insert").select("shard", "generation", "filter")
        return replace(self, holders=holders, counts=counts, filters=filters, generations=1)

    def save(self, path: str) -> None:
        """Write the index to a new folder."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        self.holders.sparkSession.createDataFrame(
            [(self.shards, self.least_points, self.generations)], "shards int, least_points int, generations int").write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """An index that ``save`` has written."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in _TABLES), *spark.read.parquet(f"{path}/settings").first())

    def repeated(self) -> DataFrame:
        """``line`` of every line that at least two documents hold."""
        suspects = self.counts.where("known or documents > 1").select("line").distinct()
        return self._held(suspects).where("documents > 1").select("line")

    def surplus(self) -> DataFrame:
        """``doc_id, lines``: repeated lines of each document that are not their first holder."""
        held = self.holders.join(self.repeated(), "line").groupBy("line", "doc_id").agg(
            F.sum("change").alias("change")).where("change > 0").select("line", "doc_id")
        held = stored(held, "repeated_line_holders")
        first = held.groupBy("line").agg(F.min("doc_id").alias("first_id"))
        return held.join(first, "line").where("not (doc_id <=> first_id)").groupBy("doc_id").agg(
            F.collect_set("line").alias("lines"))


def _without_lines(least_points: int):
    """A column function that takes lines out of texts.  Only texts that change come back."""
    kind = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def left(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, surplus_lines in batches:
            changed, before, dropped = [], [], []
            for text, surplus in zip(binary_rows(texts), surplus_lines.to_pylist(), strict=True):
                data = b"" if text is None else text.to_pybytes()
                kept = None
                if surplus:
                    surplus, lines = set(surplus), data.split(b"\n")
                    kept = [line for line in lines if line_key(line, least_points) not in surplus]
                changed.append(None if kept is None else b"\n".join(kept))
                before.append(data.count(b"\n") + 1)
                dropped.append(0 if kept is None else before[-1] - len(kept))
            yield pa.StructArray.from_arrays(
                [pa.array(changed, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                fields=list(kind))

    return left


def drop_repeated_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """Leave each repeated line only in the document with the smallest id that holds it.

    Returns ``document`` (a struct of the given columns), ``text`` (what stays), ``n_lines`` (at
    first) and ``n_dropped``.  Lines of fewer than ten code points always stay.  Null text counts
    as one empty line.  Rows that repeat a document's id count as the same document; rows
    without an id keep all their lines.
    """
    surplus = index.surplus().withColumnRenamed("doc_id", "holder")
    rows = documents.select(F.struct("*").alias("document"))
    joined = rows.join(surplus.hint("shuffle_hash"), F.col("document.doc_id").cast("long") == F.col("holder"), "left")
    left = _without_lines(index.least_points)(F.col("document.text").cast("binary"), "lines")
    return joined.select("document", left.alias("left")).select(
        "document", F.coalesce("left.text", "document.text", F.lit("")).alias("text"), "left.n_lines", "left.n_dropped")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines it shares with earlier ones."""
    documents = table(spark, data_dir, "documents")
    left = drop_repeated_lines(documents, LineIndex.empty(spark).add(documents))
    return left.select("document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), repeated AS (
  SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10
  GROUP BY key HAVING count(DISTINCT doc_id) > 1
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (first_id <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (first_id IS NULL OR first_id = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""
