"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions.

Every metric is computed per row, so the job is a single scan with no shuffle and no UDFs.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# The most frequent function words of each supported language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


class Rule(NamedTuple):
    """Inclusive bounds on one of the ``COUNT_COLUMNS``, or on its ratio to another. A zero denominator passes."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self) -> Column:
        """Return whether the rule is violated. Uses decimal arithmetic so that a value exactly on a bound passes."""
        denominator = self.per or "1"
        bounds = (("<", self.least), (">", self.most))
        predicates = [
            f"{self.count} {op} {bound}BD * {denominator}"
            for op, bound in bounds
            if bound is not None
        ]
        return expr(f"{denominator} > 0 AND ({' OR '.join(predicates) or 'false'})")


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repetitive", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.06),
    Rule("shouting", "n_capitals", per="word_chars", most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``broken_rules`` names, and ``kept`` (true if all rules pass).

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once in the text.
    Null text is treated as empty, so all its counts are 0.
    """
    # Expand the struct with a generator so that a downstream filter does not recompute the counts for each rule.
    counts_df = docs.select("doc_id", inline(array(compute_text_counts(col("text")))))
    violations = array_compact(
        array(*(when(rule.is_broken(), rule.name) for rule in rules))
    ).cast("array<string>")
    return counts_df.withColumns(
        {"broken_rules": violations, "kept": size(violations) == 0}
    )


def compute_text_counts(text: Column) -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` for a text column."""
    text = coalesce(text.cast("string"), lit(""))
    stop_words = sorted(set(" ".join(STOP_WORDS.values()).split()))

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(regexp_replace(text, "[^#*$%&|<>]+", "")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(stop_words))
            ),
            "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
                )
            ),
            "n_ellipsis_lines": size(
                F.filter(
                    lines, lambda line: _ends_with_ellipsis(rtrim(line, lit(" \t\r")))
                )
            ),
        }
        return struct(
            *(values[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return zip_with(array(all_words), array(non_blank_lines), build_counts)[0]


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it, including inside nested lambdas."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent in O(n log n) time."""

    def build_trigram(word: Column, index: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[index + 1], words[index + 2]).alias("words"),
            index.alias("place"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["words"].isin(
                get(trigrams, index - 1)["words"], get(trigrams, index + 1)["words"]
            )

        positions = transform(
            F.filter(trigrams, is_duplicate),
            lambda entry: sequence(entry["place"], entry["place"] + 2),
        )
        return size(array_distinct(flatten(positions)))

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return _evaluate_once(
        sort_array(transform(start_words, build_trigram)), count_covered_words
    )
