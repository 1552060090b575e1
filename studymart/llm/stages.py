"""Corpus pipeline stages. Each takes the Spark session, the previous stage's documents, and the source directory."""

from pyspark.sql import DataFrame, SparkSession

from studymart.llm import jobs
from studymart.llm.decontamination import drop_contaminated
from studymart.llm.jaccard_join import drop_similar_documents
from studymart.llm.packing import pack_documents
from studymart.llm.quality_classifier import MIN_QUALITY_SCORE
from studymart.llm.substring_dedup import remove_duplicate_spans


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    return docs.filter(
        jobs.fit_quality_scorer(docs, jobs.training_labels(spark, source_dir))
        >= MIN_QUALITY_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard index >= 0.8 on five-word shingles).

    Texts with no words are not clustered and are kept. Rows with a null id are dropped.
    """
    return drop_similar_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove spans of at least 50 words that also occur in a document with a smaller id, and update ``n_chars``.

    Documents whose words are all removed are dropped.
    """
    return remove_duplicate_spans(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise every row and return its chunks with their token ids and sequence positions. Null text is treated as empty."""
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.BYTE_LEVEL_VOCABULARY)
    return pack_documents(docs, tokenizer_path, jobs.SEQUENCE_TOKENS, jobs.EOS_TOKEN_ID)
