"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from studymart.llm import stages
from studymart.llm.jobs import table
from studymart.sources.scratch import ScratchScope, create_scratch_folder, stage, tidy

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("best_fit_packing", stages.pack_sequences),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next,
    so losing an executor recomputes at most one stage. Each checkpoint is deleted once the next is written.
    """
    docs = table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for stage_name, transform in STAGES:
        checkpoint = create_scratch_folder(spark, stage_name)
        with ScratchScope():
            docs = stage(transform(spark, docs, sf_dir), folder=checkpoint)
        if previous_checkpoint is not None:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs
