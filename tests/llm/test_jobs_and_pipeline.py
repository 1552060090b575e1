"""Test the jobs against their reference SQL and the pipeline against synthetic data with known defects."""

from collections import Counter
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from studymart import plain_sql
from studymart.llm import jobs
from studymart.llm.__main__ import main
from studymart.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_words,
)
from tests.support import make_arrow_table, bag, collect_tuples, list_scratch_folders

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize(
    "name", [name for name in jobs.JOBS if plain_sql.has_statement(name)]
)
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, name, data):
    edge_cases = list(enumerate(2 * EDGE_CASE_TEXTS))
    tables = {
        "documents": [(*row, None, None, None) for row in edge_cases],
        "pages": [(page_id, None, text) for page_id, text in edge_cases],
    }
    source_dir = sample_dir if data == "sample" else write_tables(tmp_path, **tables)
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
    result_df = jobs.JOBS[name](spark, source_dir)
    expected = connection.sql(plain_sql.statement(name))
    assert result_df.columns == expected.columns and bag(result_df) == Counter(
        expected.fetchall()
    )


def test_each_stage_removes_target_defect_and_preserves_clean_documents(
    spark, tmp_path
):
    # All text is synthetic. The low-quality documents are deliberately corrupted.
    rng = Random(6)
    clean = {
        doc_id: make_random_words(rng, rng.randint(150, 250)) for doc_id in range(60)
    }
    question = make_random_words(rng, 20)
    low_quality = {
        doc_id: [f"{word.upper()}!!" for word in make_random_words(rng, 20)] * 9
        for doc_id in range(100, 130)
    }
    unique_prefix = make_random_words(rng, 140)
    injected = {200: clean[1], 201: apply_random_edits(rng, clean[2], 2)}
    injected |= {
        202: unique_prefix + clean[3][:51],
        203: make_random_words(rng, 170) + question,
    }
    texts = {
        doc_id: " ".join(words)
        for doc_id, words in (clean | low_quality | injected).items()
    }
    source_dir = write_tables(
        tmp_path,
        documents=[
            (doc_id, text, None, "web", len(text))
            for doc_id, text in [*texts.items(), (4, texts[4])]
        ],
        labels=[
            (doc_id, int(doc_id in clean), 0)
            for doc_id in [*range(45), *range(100, 120)]
        ],
        benchmark=[(0, " ".join(question))],
    )

    docs_df, dropped_ids = jobs.table(spark, source_dir, "documents"), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs_df, source_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in bag(docs_df.select("doc_id"))
                - bag(output_df.select("doc_id"))
            )
        )
        docs_df = output_df
    assert dropped_ids == [list(low_quality), [4, 200, 201], [], [203]]
    expected_texts = {doc_id: texts[doc_id] for doc_id in clean} | {
        202: " ".join(unique_prefix) + " "
    }
    assert bag(docs_df) == Counter(
        (doc_id, text, None, "web", len(text))
        for doc_id, text in expected_texts.items()
    )

    folders_before = list_scratch_folders(spark)
    assert bag(corpus_pipeline.run(spark, source_dir)) == bag(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, source_dir)
    )
    assert len(list_scratch_folders(spark) - folders_before) == 1


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None)]],
    ids=["no rows", "odd rows"],
)
def test_stages_handle_edge_cases_and_column_name_collisions(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    source_dir = write_tables(tmp_path)
    *filtered_dfs, packed_df = (
        transform(spark, docs_df, source_dir) for _, transform in corpus_pipeline.STAGES
    )
    deduplicated_rows = bag(docs_df.dropna(subset="doc_id").distinct())
    assert list(map(bag, filtered_dfs)) == [
        bag(docs_df),
        deduplicated_rows,
        bag(docs_df),
        bag(docs_df),
    ]
    assert packed_df.filter("piece = 0").count() == len(rows)


@pytest.mark.parametrize("name", jobs.JOBS)
def test_cli_runs_job_on_empty_tables(spark, tmp_path, name):
    main(
        [
            name,
            "--sources",
            write_tables(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "result"))) == []
