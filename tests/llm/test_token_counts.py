from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers.models import WordPiece

from studymart.llm import jobs
from studymart.llm.token_counts import PieceCounter, load_word_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words
from tests.support import collect_tuples

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abéè", min_size=1, max_size=4)
)


def make_wordpiece_model(vocabulary) -> WordPiece:
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    return WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(PIECES, max_size=40),
    st.lists(st.text("abéè", min_size=1, max_size=12), max_size=10),
)
def test_automaton_matches_greedy_wordpiece(vocabulary, words):
    counter = PieceCounter(vocabulary)
    model = make_wordpiece_model(vocabulary)
    for word in words:
        assert counter.pieces_in(word.encode()) == sum(
            token.id > 0 for token in model.tokenize(word)
        )


def test_counts_match_wordpiece_tokenizer_on_public_vocabulary(spark, data_dir):
    vocabulary = load_word_pieces(jobs.resolve_tokenizer_path(jobs.PIECE_VOCABULARY))
    sample = [
        row.text
        for row in jobs.table(spark, str(data_dir / "sf0.001"), "documents").collect()
    ]
    rows = list(
        enumerate([*sample, *(text and text[:300] for text in EDGE_CASE_TEXTS)])
    )
    model = make_wordpiece_model(vocabulary)
    expected = []
    for doc_id, text in 2 * rows:
        ids = [token.id for word in split_words(text) for token in model.tokenize(word)]
        expected.append((doc_id, (len(split_words(text)), len(ids), ids.count(0))))
    counts_df = documents(spark, 2 * rows).select(
        "doc_id", PieceCounter(vocabulary).count(col("text"))
    )
    assert sorted(collect_tuples(counts_df)) == sorted(expected)


def test_counts_long_word_in_linear_time_and_handles_empty_input(spark):
    counts_col = PieceCounter(["a", "##a", "##" + "a" * 2000 + "b"]).count(col("text"))
    assert collect_tuples(
        documents(spark, [(1, "a" * 10**6)]).select(counts_col)
    ) == [((1, 10**6, 0),)]
    assert collect_tuples(documents(spark, []).select(counts_col)) == []
