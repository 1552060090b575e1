"""Jobs that run each corpus operator with its production parameters on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``. Vocabulary files are read from
``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    length,
    lit,
    log2,
    regexp_replace,
    sha2,
    trim,
)

from studymart.llm import packing, warc
from studymart.llm.decontamination import detect_contamination
from studymart.llm.jaccard_join import similar_groups
from studymart.llm.quality_classifier import MIN_QUALITY_SCORE, fit_quality_model
from studymart.llm.quality_rules import BASE_RULES, apply_rules
from studymart.llm.shingles import Similarity
from studymart.llm.substring_dedup import find_duplicate_spans
from studymart.llm.token_counts import PieceCounter, load_word_pieces
from studymart.llm.toxicity import SEED_WORDS, fit_toxicity_chain
from studymart.llm.training import is_held_out
from studymart.sources.scratch import create_scratch_folder, tidy

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "labels").filter(~is_held_out(col("doc_id")))


def fit_quality_scorer(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit the quality model on labelled ``docs``, with a log2 length bucket as metadata, and return its score column."""
    recorded_length = (
        col("n_chars").try_cast("long") if "n_chars" in docs.columns else lit(None)
    )
    metadata = [
        floor(log2(greatest(coalesce(recorded_length, length("text")), lit(1))))
    ]
    return fit_quality_model(docs, labels, metadata).score(col("text"), metadata)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    docs = table(spark, source_dir, "documents")
    score = fit_quality_scorer(docs, training_labels(spark, source_dir))
    scored = docs.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict overall and per-category toxicity probabilities for every document."""
    docs = table(spark, source_dir, "documents")
    classifier_chain = fit_toxicity_chain(
        docs, training_labels(spark, source_dir), ["toxic"], SEED_WORDS
    )
    return docs.select(
        "doc_id", classifier_chain.score(col("text")).alias("scores")
    ).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        col("scores.toxic").alias("score"),
        (col("scores.toxic") >= 0.5).alias("toxic"),
        *(
            col("scores")[category].alias(f"{category}_score")
            for category in SEED_WORDS
        ),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document and return a hash of the remaining words."""
    deduplicated = find_duplicate_spans(
        table(spark, source_dir, "documents"), min_words=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r]\s*| \s+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def word_piece_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's words and greedy word-piece tokens."""
    counter = PieceCounter(
        load_word_pieces(resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    )
    counts = table(spark, source_dir, "documents").select(
        "doc_id", counter.count(col("text")).alias("counts")
    )
    return counts.select("doc_id", "counts.*")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, even with a few words changed."""
    return detect_contamination(
        table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles have a Jaccard index of at least 0.85."""
    return similar_groups(
        table(spark, source_dir, "documents"),
        Similarity(shingle_words=4, threshold=0.85),
    )


@tidy
def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, read them back, and return each page's record metadata."""
    archive_dir = create_scratch_folder(spark, "warc").path
    warc.write_archives(
        table(spark, source_dir, "pages").selectExpr(
            "page_id", "url", "html AS payload"
        ),
        archive_dir,
    )
    payload = col("payload")
    payload_cols = {
        "payload_bytes": length(payload).cast("long"),
        "payload_digest": warc.payload_digest(payload),
    }
    records = warc.read_records(spark, archive_dir).withColumns(payload_cols)
    records = records.select(
        "page_id", "record_type", "record_id", "original_record_id", *payload_cols
    )
    return warc.resolve_revisits(records, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, replacing each chunk's token ids with a checksum."""
    docs = table(spark, source_dir, "documents")
    vocabulary_path = resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY, tokenizer_dir)
    chunks = packing.tokenize_into_chunks(
        docs, vocabulary_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    chunks = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_chunks_to_sequences(
        chunks, SEQUENCE_TOKENS, packing.estimate_shard_count(docs, SEQUENCE_TOKENS)
    )


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute document metrics and apply the quality rules, flagging failures of the two base rules separately."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    rule_results = apply_rules(table(spark, source_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rule_results.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        array_join("broken_rules", ",").alias("reasons"),
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        toxicity_scores,
        repeated_passages,
        word_piece_counts,
        benchmark_contamination,
        near_duplicate_groups,
        archived_pages,
        packed_pieces,
        rule_verdicts,
    )
}
