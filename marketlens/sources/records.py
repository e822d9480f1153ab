"""Records of CSV files whose quoted fields hold line breaks, read by many tasks.

Spark can split a CSV file over tasks only if every line is a record. Here the lines
are read in splits of the file. A first pass counts quotation marks, which tells in
which splits a quoted field is still open at the start. Each task then joins the lines
of its records. Only records that cross from one split into the next are put together
afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "record string, path string, split long, piece int"
#: A whole record, and the parts of one that crosses splits.
WHOLE, FIRST, LATER = 0, 1, 2


def _pieces(lines: pa.ChunkedArray, quoted: bool) -> tuple[pa.Array, pa.Array, bool]:
    """Lines joined to the records that end here, the lines left over, and whether these are inside quotes."""
    lines = lines.combine_chunks()
    after = (np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + quoted) % 2
    ends = np.flatnonzero(after == 0) + 1
    edges = pa.array(np.concatenate([[0], ends]), pa.int32())
    done = int(ends[-1]) if len(ends) else 0
    records = pc.binary_join(pa.ListArray.from_arrays(edges, lines.slice(0, done)), "\n")
    return records, lines.slice(done), bool(len(after) and after[-1])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record (column ``record``) of the CSV files at ``path``, without each file's header."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"))
    marks = lines.groupBy("path", "split").agg((F.sum(F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2).alias("odd"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    inside = marks.select("path", "split", (F.sum("odd").over(earlier) % 2).alias("open")).where("open = 1")
    inside = {(row["path"], row["split"]) for row in inside.collect()}

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, quoted, first, later = None, pa.array([], pa.string()), False, False, False

        def rows(records: pa.Array, piece: int) -> pa.RecordBatch:
            size = len(records)
            return pa.RecordBatch.from_arrays([records, pa.array([place[0]] * size, pa.string()), pa.array([place[1]] * size, pa.int64()),
                                               pa.array([piece] * size, pa.int32())], ["record", "path", "split", "piece"])

        def rest() -> Iterator[pa.RecordBatch]:
            if len(held):
                yield rows(pa.array(["\n".join(held.to_pylist())], pa.string()), LATER if later else FIRST)

        for batch in batches:
            paths, splits = batch["path"], batch["split"].to_numpy()
            changes = np.flatnonzero(np.append(True, (splits[1:] != splits[:-1]) | pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)))
            for begin, end in zip(changes, np.append(changes[1:], len(batch)), strict=True) if len(batch) else ():
                here = paths[begin].as_py(), int(splits[begin])
                if here != place:
                    yield from rest()
                    place, held, quoted = here, held[:0], here in inside
                    first, later = here[1] == 0, quoted
                opened = quoted if not len(held) else later and here in inside
                records, held, quoted = _pieces(pa.chunked_array([held, batch["value"].slice(begin, end - begin)]), opened)
                if len(records) and later:
                    yield rows(records[:1], LATER)
                    records, later = records[1:], False
                if len(records) and first:
                    records, first = records[1:], False
                yield rows(records, WHOLE)
        yield from rest()

    pieces = lines.mapInArrow(joined, PIECES)
    records = pieces.where(F.col("piece") == WHOLE).select("record")
    if inside:
        order = Window.partitionBy("path").orderBy("split", F.desc("piece"))
        parts = (pieces.where(F.col("piece") != WHOLE)
                 .withColumn("number", F.count_if(F.col("piece") == FIRST).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
        whole = parts.groupBy("path", "number").agg(F.array_sort(F.collect_list(F.struct("split", "record"))).alias("parts"))
        records = records.union(whole.select(F.array_join("parts.record", "\n")))
    return records.where("record <> ''")
