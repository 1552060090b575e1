import re
from collections import Counter
from random import Random

from studymart.llm.quality_rules import COUNT_COLUMNS, Rule, apply_rules
from studymart.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_words, split_words
from tests.support import collect_tuples, get_physical_plan


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = Random(8)
    fragments = [
        "a",
        "b",
        "ab",
        "#",
        "<😀>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    rows = 2 * list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "a a a",
                "a a a a",
                "\n".join(make_random_words(rng, 150_000, 90)),
            ]
        )
    )
    actual = collect_tuples(
        apply_rules(documents(spark, rows)).select("doc_id", *COUNT_COLUMNS[:5])
    )
    assert sorted(actual) == sorted(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_each_defect_fails_only_its_corresponding_rule(spark):
    # Synthetic text with one deliberate defect per variant.
    lines = [
        f"the {' '.join(make_random_words(Random(seed), 7))}" for seed in range(10)
    ]
    text = "\n".join(lines)
    invalid_texts = {
        "too_short": lines[0],
        "repetitive": " ".join(2 * lines),
        "word_length": text.replace("w", "w" * 12),
        "symbols": text.replace("w", "#"),
        "few_stop_words": text.replace("the", "thy"),
        "shouting": text.replace("w", "word").upper(),
        "repeated_lines": "".join(f"{line}\nmenu\nhome\n" for line in lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": text.replace("\n", "... \n"),
    }
    result_df = apply_rules(
        documents(spark, list(enumerate([text, *invalid_texts.values()])))
    ).orderBy("doc_id")
    assert collect_tuples(result_df.select("broken_rules", "kept")) == [
        ([], True),
        *(([name], False) for name in invalid_texts),
    ]


def test_rule_bounds_are_inclusive(spark):
    docs_df = documents(
        spark,
        [(count, "# " * count + "a " * (100 - count)) for count in (28, 29, 30)]
        + [(0, None)],
    )
    result_df = apply_rules(
        docs_df, [Rule("narrow", "n_symbols", per="n_words", least=0.29, most=0.29)]
    )
    assert sorted(collect_tuples(result_df.filter("kept").select("doc_id"))) == [
        (0,),
        (29,),
    ]
    assert apply_rules(docs_df, []).filter("kept").count() == 4


def test_quality_filter_uses_single_scan_and_tokenizes_once(spark):
    valid_df = apply_rules(stage(documents(spark, []))).filter("kept")
    assert (
        not re.search("Exchange|Python|Arrow", get_physical_plan(valid_df))
        and get_physical_plan(valid_df).count("regexp_extract_all") == 1
    )
    assert collect_tuples(valid_df) == []
