"""Bounded samples of labelled documents, to learn classifiers from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier learns from at most.
SAMPLE = 20_000


def labelled(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled ids, picked by a hash.

    ``labels``: doc_id and label (0 or 1). An id labelled several times has the
    label of most of its rows (1 if tied); null ids and labels are left out. The
    picked labels are broadcast: no more than ``rows`` short rows. Ids that several
    documents share give several rows.
    """
    one = (labels.filter("doc_id is not null and label is not null").groupBy("doc_id")
           .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(one), "doc_id")
