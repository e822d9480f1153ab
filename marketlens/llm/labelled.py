"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the checksum of a key's text falls in one of `folds` folds; a missing key never does."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    per_class: int, max_chars: int) -> pa.Table:
    """Up to `per_class` documents of each label, as columns `text` (bytes), `label` and `weight`.

    Rows are picked from the labels that satisfy `usable`, in the order of a
    hash of their doc_id, so the sample is random yet repeatable. Ids whose
    picked labels disagree and texts over `max_chars` characters are left out of
    the fit. The picked ids number at most `2 * per_class`, so they are
    broadcast and the documents are scanned without a shuffle.

    A label with more than `per_class` rows is rarer in the sample than in the
    table. The weights restore its share, so that a score means the same
    whatever the size of the table. They average 1.
    """
    known = labels.where(usable).select("doc_id", F.col(label).alias("label"))
    picks = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for value in (0, 1)]
    chosen = (picks[0].unionByName(picks[1]).groupBy("doc_id")
              .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
              .where(F.col("label") == F.col("highest")).drop("highest"))
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    sample = texts.join(F.broadcast(chosen), "doc_id").select(F.col("text").cast("binary").alias("text"), "label").toArrow()
    rows = known.agg(*[F.count_if(F.col("label") == value) for value in (0, 1)]).first()
    stands_for = np.maximum(1.0, np.array(rows) / per_class)[sample["label"].to_numpy().astype(np.int64)]
    return sample.append_column("weight", pa.array(stands_for * len(stands_for) / stands_for.sum()))
