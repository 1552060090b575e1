"""Sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    struct,
    xxhash64,
)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 20% holdout set reserved for evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size of a training sample."""

    documents: int = 16_000
    text_bytes: int = 64 << 20


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_columns: list[str], limits: SampleLimits
) -> DataFrame:
    """Sample whole documents within ``limits``, adding a ``targets`` array of 0/1 labels and a ``draw`` sort key.

    Documents are deduplicated by text, keeping the labels of the smallest id. Label rows containing a null are
    dropped, and conflicting labels resolve to the minimum. The sample is independent of partitioning.
    """
    hashed_docs = docs.withColumn("draw", xxhash64("text"))
    label_array = array(
        *(col(name).cast("boolean").cast("int") for name in label_columns)
    )
    valid_labels = labels.dropna(subset=label_columns).select(
        "doc_id", label_array.alias("targets")
    )
    doc_sizes = hashed_docs.select(
        "doc_id", "draw", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    deduped = (
        doc_sizes.join(valid_labels, "doc_id")
        .groupBy("draw")
        .agg(F.min(struct("doc_id", "targets", "size")).alias("first"))
    )
    eligible = deduped.select("draw", "first.*").filter(
        col("size") <= limits.text_bytes
    )
    sample = eligible.orderBy("draw").limit(limits.documents).toArrow()
    sample = sample.filter(
        pc.less_equal(
            pc.cumulative_sum(sample["size"].cast("int64")), limits.text_bytes
        )
    )
    sampled_labels = docs.sparkSession.createDataFrame(sample, eligible.schema).drop(
        "size"
    )
    return hashed_docs.join(
        broadcast(sampled_labels), ["doc_id", "draw"]
    ).dropDuplicates(["draw"])
