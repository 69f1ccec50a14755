"""Labelled documents for fitting classifiers, all of them or a bounded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.frames import hash_unit
from strata.session import cut

#: Labelled rows that a classifier is fitted on, at most (as expected by the draw).
FIT_ROWS = 20_000


def held_out(id_col: str = "doc_id", folds: int = 5):
    """True for the documents that no fit may see."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0


def labelled(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, y)`` of every labelled document outside the held-out fold."""
    usable = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    return usable.groupBy("doc_id").agg(F.max(label).alias("y"))


def fit_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = FIT_ROWS) -> DataFrame:
    """``(text, y)`` of about ``rows`` labelled documents outside the held-out
    fold, drawn by a hash of the id.

    Rows without an id, a label or a partner are left out.  The drawn labels
    are a bounded table of two numbers a row, so they are broadcast.
    """
    usable = labelled(labels, label)
    share = rows / max(usable.count(), 1)
    drawn = cut(usable.filter(hash_unit(11, F.col("doc_id")) < F.lit(share)))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("y").cast("double"))
