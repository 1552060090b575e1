import zlib
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from studymart.llm import jobs
from studymart.llm.factorization import FactorizationMachine, SparseRows
from studymart.llm.quality_classifier import fit_quality_model
from studymart.llm.toxicity import fit_toxicity_chain
from studymart.llm.training import SampleLimits, sample_labelled_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_words
from tests.support import make_df, collect_tuples
from tests.test_models import area_under_curve


def held_out(spark, data_dir, job, label_column: str):
    source_dir = str(data_dir / "sf0.1")
    scores = job(spark, source_dir).toPandas()
    assert (
        len(scores) == jobs.table(spark, source_dir, "documents").count()
        and scores.score.between(0, 1).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    training_ids = {
        row.doc_id for row in jobs.training_labels(spark, source_dir).collect()
    }
    assert training_ids.isdisjoint(scores[scores.held_out].doc_id)
    labels = jobs.table(spark, source_dir, "labels").selectExpr(
        "doc_id", f"{label_column} = 1 AS label"
    )
    return scores[scores.held_out].merge(labels.toPandas())


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    columns = np.array([7, 0, 3, 8, 4])
    values = rng.normal(size=5)
    pairs = combinations(zip(model.factors[columns], values), 2)
    expected = (
        0.3
        + model.weights[columns] @ values
        + sum(a @ b * x * y for (a, x), (b, y) in pairs)
    )
    assert model.margins(
        SparseRows(columns, values, np.array([0, 0, 5]))
    ) == pytest.approx([0.3, expected])


def test_quality_model_learns_nonlinear_word_metadata_interactions(spark):
    """The label is positive only when the marker word matches the metadata value, which no linear model can learn."""
    rows = [(i, f"{['left', 'port'][i % 2]} " * 9 + f"n{i:03}") for i in range(400)]
    docs = documents(spark, rows)
    metadata = [expr("nullif(doc_id div 2 % 2, 0)")]
    labels = make_df(
        spark,
        "doc_id bigint, quality int",
        [(i, int(i % 4 in (0, 3))) for i in range(300)],
    )
    model = fit_quality_model(docs, labels, metadata)
    scores = docs.filter("doc_id >= 300").select(
        "doc_id", model.score(docs.text, metadata)
    )
    assert all(
        (score > 0.5) == (doc_id % 4 in (0, 3))
        for doc_id, score in collect_tuples(scores)
    )


def test_predicts_quality_for_held_out_documents(spark, data_dir):
    scores = held_out(spark, data_dir, jobs.quality_scores, "quality")
    assert area_under_curve(scores.label, scores.score) > 0.99
    assert (
        scores.predicted[scores.label].mean() > 0.99
        and scores.predicted[~scores.label].mean() < 0.05
    )


def test_predicts_toxicity_for_held_out_documents(spark, data_dir):
    scores = held_out(spark, data_dir, jobs.toxicity_scores, "toxic")
    assert area_under_curve(scores.label, scores.score) > 0.95
    assert (
        scores.toxic[scores.label].mean() > 0.8
        and scores.toxic[~scores.label].mean() < 0.01
    )


def test_classifier_chain_relies_only_on_earlier_predictions_that_generalise(spark):
    # The insults are synthetic. The first category's labels are random, so a model can only memorise them.
    rng = Random(3)
    insults = [f"{i}zz" for i in range(100, 130)]
    label_rows = [(i, rng.randrange(2), int(i % 3 == 0)) for i in range(900)]
    rows = [
        (i, " ".join(make_random_words(rng, 30) + rng.sample(insults, rude)))
        for i, _, rude in label_rows
    ]
    labels = make_df(spark, "doc_id bigint, noise int, rude int", label_rows[:800])
    labels = labels.selectExpr("*", "noise AS echo", "rude AS toxic")
    docs = documents(
        spark, [*rows, (900, "calm " * 100_000 + insults[0].upper() + "!")]
    )
    chain = fit_toxicity_chain(docs, labels, ["noise", "rude", "echo", "toxic"])
    assert (
        chain.links["toxic"].earlier[1] > 3 and abs(chain.links["echo"].earlier[0]) < 3
    )
    scores = collect_tuples(
        docs.filter("doc_id >= 800").select("doc_id", chain.score(docs.text)["toxic"])
    )
    assert all((score > 0.5) == (doc_id % 3 == 0) for doc_id, score in scores)


@pytest.mark.parametrize(
    "marks",
    [[], [(0, None)], [(3, 1)], [(0, 0), (1, 1), (1, 0), (4, 1), (77, 1), (None, 0)]],
)
def test_returns_valid_probabilities_for_edge_case_documents_and_labels(spark, marks):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    )
    labels = make_df(spark, "doc_id bigint, quality int", marks).withColumn(
        "toxic", col("quality")
    )
    toxicity = fit_toxicity_chain(docs, labels, ["quality", "toxic"]).score(
        col("text")
    )["toxic"]
    scores = {
        row[0]: row[1:]
        for row in collect_tuples(
            docs.select("doc_id", jobs.fit_quality_scorer(docs, labels), toxicity)
        )
    }
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1 and scores[0] == scores[1]
    assert all(0 <= score <= 1 for pair in scores.values() for score in pair)
    assert collect_tuples(documents(spark, []).select(toxicity)) == []


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    docs = documents(spark, [(i, f"text {max(i, 50)}") for i in range(100)])
    labels = make_df(spark, "doc_id bigint, quality int", [(i, 1) for i in range(100)])

    def get_sampled_ids(df, limits: SampleLimits) -> list[int]:
        return sorted(
            row.doc_id
            for row in sample_labelled_documents(
                df, labels, ["quality"], limits
            ).collect()
        )

    assert get_sampled_ids(docs.union(docs), SampleLimits()) == [0, *range(51, 100)]
    assert get_sampled_ids(docs, SampleLimits(documents=10)) == get_sampled_ids(
        docs.repartition(7), SampleLimits(text_bytes=70)
    )
