"""A bounded sample of labelled documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import materialize


def labelled_sample(
    documents: DataFrame, labels: DataFrame, per_class: int, eligible: Column | None = None
) -> DataFrame:
    """Up to ``per_class`` documents of each quality label, with their whole texts.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad).  ``eligible`` is a condition on ``doc_id``
    that keeps, say, held-out documents away from training.  Rows are drawn by
    a hash of the id, so reruns draw the same ones.  Missing labels, ids that
    carry both labels and null texts are left out.

    Returns ``doc_id``, ``text``, ``quality`` and ``weight``: how many
    labelled documents of its class each sampled one stands for.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
    if eligible is not None:
        known = known.where(eligible)
    known = (
        known.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
        .where("quality = _most")
        .select("doc_id", "quality")
    )
    drawn = None
    for quality in (0, 1):
        of_class = known.where(F.col("quality") == quality)
        some = of_class.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        share = of_class.agg((F.count("*") / F.least(F.count("*"), F.lit(per_class))).alias("weight"))
        some = some.join(F.broadcast(share))
        drawn = some if drawn is None else drawn.unionByName(some)
    texts = documents.select("doc_id", "text").where("text is not null")
    return materialize(texts.join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]))
