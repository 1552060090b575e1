"""Detect each file's licence by TF-IDF cosine similarity to templates, or inherit it from the nearest licence file.

Only built-in DataFrame functions are used. Document frequencies are computed from the templates, so a file's
direct match never depends on the rest of the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    lower,
    map_keys,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from studymart.llm.license_templates import FULL_TEXTS, TEMPLATES
from studymart.operators.joins import lookup_join, union_all
from studymart.operators.skew import stage_compacted
from studymart.sources.scratch import stage, tidy

MIN_COSINE = 0.6
# Excerpts can start at any offset, so they need a stricter threshold: "all the rights" in prose must not match.
MIN_EXCERPT_COSINE = 0.85
# Many permissive licences also begin with "All rights reserved", so any other match takes precedence.
LOWEST_PRIORITY_LICENSE = "LicenseRef-All-Rights-Reserved"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[sc]e|copying)([-.][^/]*)?$"
_DATE_TERM_PATTERN = r"^(\d\d+|january|february|march|april|may|june|july|august|september|october|november|december)$"
_SENTENCE_SPLIT_PATTERN = r"\s(?<=[.!?;|]\s)"
_LINE_DECORATION = " \t\r\n#*/-"
_HEADER_LINES = 3
_FILE_KEYS = ["doc_id", "path"]
_ROUND_DIGITS = 6
# Upper bound on the squared term frequency: (1 + ln n)^2 < 1.5 n for every count n.
_MAX_SQUARED_TF_PER_USE = 1.5


@tidy
def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    full_texts: Mapping[str, str] = FULL_TEXTS,
) -> DataFrame:
    """Return ``license``, ``cosine``, ``basis`` and ``found_in`` for each ``doc_id`` and ``path`` in ``files``.

    ``basis`` is ``own`` if the file's ``text`` matches a template, or else ``inherited`` if a LICENSE or
    COPYING file in its directory or the nearest ancestor does; ``found_in`` is the matching file's path.
    Otherwise ``basis`` is ``none`` and the other result columns are null. Paths are slash-separated. A null text
    matches nothing and a null path inherits nothing. Ties go to the name that sorts last, and rows are deduplicated.

    Candidates are every line, every sentence within a line, every three consecutive lines and each whole licence
    file. Any excerpt with as many terms as the template can also match if it reaches ``MIN_EXCERPT_COSINE`` too.
    A match must share two non-date terms with its template, mention a licence or be a bare identifier. For example,
    the line "MIT" is a licence notice, but the German "Mit." and "June 1991" are not.

    Licence files are also compared with the ``full_texts`` of the licences in ``templates``. These use separate
    document frequencies, so they do not affect the weights of the short templates.
    """
    files = files.select(
        "doc_id", col("path").cast("string"), col("text").cast("string")
    )
    templates_with_spdx = {
        name: (*variants, f"SPDX-License-Identifier: {name}")
        for name, variants in templates.items()
    }
    template_index = _TemplateIndex(files.sparkSession, templates_with_spdx)
    matches = _match_windows(
        _extract_candidate_windows(files, template_index, min_cosine),
        template_index,
        min_cosine,
    )
    if full_text_templates := {
        name: [text] for name, text in full_texts.items() if name in templates
    }:
        file_windows = files.filter(col("path").rlike(_LICENSE_FILE_PATTERN))
        file_windows = file_windows.select(
            *_FILE_KEYS,
            inline(
                array(_build_window_struct(col("text"), _extract_terms(col("text"))))
            ),
        )
        matches = union_all(
            [
                matches,
                _match_windows(
                    file_windows,
                    _TemplateIndex(files.sparkSession, full_text_templates),
                    min_cosine,
                ),
            ]
        )
    direct_match = col("best").withField("found_in", col("path"))
    candidates = union_all(
        [
            files.select(_FILE_KEYS),
            matches.select(*_FILE_KEYS, direct_match.alias("own")),
        ]
    )
    file_matches = candidates.groupBy(_FILE_KEYS).agg(F.max("own").alias("own"))
    file_matches = stage_compacted(
        file_matches.withColumn("directory", _parent_directory())
    )

    license_files = file_matches.filter(
        col("own").isNotNull() & col("path").rlike(_LICENSE_FILE_PATTERN)
    )
    directory_licenses = license_files.groupBy(col("directory").alias("ancestor"))
    directory_licenses = stage_compacted(
        directory_licenses.agg(F.max("own").alias("declared"))
    )
    depth = explode(sequence(lit(1), size(split("directory", "/")))).alias("depth")
    ancestors = file_matches.select("directory").distinct().select("directory", depth)
    ancestors = ancestors.withColumn(
        "ancestor", expr("substring_index(directory, '/', depth)")
    )
    inherited_licenses = lookup_join(
        ancestors, directory_licenses, ["ancestor"]
    ).groupBy("directory")
    inherited_licenses = stage_compacted(
        inherited_licenses.agg(max_by("declared", "depth").alias("inherited"))
    )

    return lookup_join(
        file_matches, inherited_licenses, ["directory"], "left"
    ).selectExpr(
        *_FILE_KEYS,
        "coalesce(own, inherited).license AS license",
        "coalesce(own, inherited).cosine AS cosine",
        "CASE WHEN own IS NOT NULL THEN 'own' WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END AS basis",
        "coalesce(own, inherited).found_in AS found_in",
    )


def _parent_directory() -> Column:
    """Return the parent directory of ``path`` with one slash before each segment, or an empty string for the root."""
    return regexp_replace(
        regexp_replace(concat(lit("/"), "path"), "/+", "/"), "/[^/]*$", ""
    )


def _extract_terms(text: Column) -> Column:
    """Tokenize ``text`` into lowercase words and version numbers, normalizing versions such as 3.0 to 3."""
    normalized = replace(
        regexp_replace(lower(text), r"\.(?<=\d\.)0\b", ""), lit("licenc"), lit("licens")
    )
    return regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)


def _count_terms(df: DataFrame, group_cols: list[str], terms: Column) -> DataFrame:
    return (
        df.select(*group_cols, explode(terms).alias("term"))
        .groupBy(*group_cols, "term")
        .count()
    )


def _l2_normalized_weight(partition_col: str) -> Column:
    weight = (1 + log("count")) * col("idf")
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(partition_col)))


def _min_shared_norm_fraction(min_cosine: float) -> float:
    """Return the minimum fraction of either vector's squared norm that a match's shared terms cover (Cauchy-Schwarz)."""
    return max(min_cosine - 10**-_ROUND_DIGITS, 0) ** 2


class _TemplateIndex:
    """TF-IDF index of the templates, with prefilters that reject a text only if it cannot match any template."""

    def __init__(self, spark: SparkSession, templates: Mapping[str, Sequence[str]]):
        texts = [
            (name, text) for name, variants in templates.items() for text in variants
        ]
        rows = array(
            *(
                struct(lit(name).alias("license"), lit(text).alias("text"))
                for name, text in texts
            )
        )
        templates_df = (
            spark.range(0, 1, numPartitions=1)
            .select(posexplode(rows))
            .selectExpr("pos AS template", "col.*")
        )
        self.names = list(templates)
        self.unseen_idf = 1 + math.log(1 + len(texts))
        idf = self.unseen_idf - log1p(count("*").over(Window.partitionBy("term")))
        term_counts = _count_terms(
            templates_df, ["template", "license"], _extract_terms(col("text"))
        ).withColumn("idf", idf)
        term_counts = term_counts.withColumn(
            "length", F.sum("count").over(Window.partitionBy("template"))
        )
        self.postings = stage_compacted(
            term_counts.withColumn("template_weight", _l2_normalized_weight("template"))
        )

    @cached_property
    def _rows(self) -> list[Row]:
        """Collected postings, sorted so that short, common words likely to occur in any prose come first."""
        return sorted(
            self.postings.collect(),
            key=lambda row: (not row.term.isalpha(), len(row.term) * row.idf, row),
        )

    @cached_property
    def _idf(self) -> dict[str, float]:
        return {row.term: row.idf for row in self._rows}

    @cached_property
    def _shares(self) -> dict[int, dict[str, float]]:
        """Fraction of each template's squared norm contributed by each term."""
        squared_weights = defaultdict(dict)
        for row in self._rows:
            squared_weights[row.template][row.term] = row.template_weight**2
        return squared_weights

    def has_key(self, terms: Column, min_cosine: float) -> Column:
        """Check whether ``terms`` contains a key term. All other terms combined weigh too little to match any template."""
        key_terms, skipped_fractions = [], [0.0] * len(self._shares)
        for term in self._idf:
            updated_fractions = [
                fraction + squared_weights.get(term, 0)
                for fraction, squared_weights in zip(
                    skipped_fractions, self._shares.values()
                )
            ]
            if max(updated_fractions) < _min_shared_norm_fraction(min_cosine):
                skipped_fractions = updated_fractions
            else:
                key_terms.append(term)
        return exists(terms, lambda term: term.isin(key_terms))

    def knows_enough(self, terms: Column, min_cosine: float) -> Column:
        """Check whether in-vocabulary ``terms`` can, in the best case, cover enough of the squared norm to match."""
        vocabulary = list(self._idf)
        min_fraction = _min_shared_norm_fraction(min_cosine)
        squared_idf = expr(
            _to_sql_map({term: idf**2 for term, idf in self._idf.items()})
        )
        known_terms = F.filter(terms, lambda term: term.isin(vocabulary))
        known_upper_bound = _MAX_SQUARED_TF_PER_USE * aggregate(
            known_terms, lit(0.0), lambda acc, term: acc + squared_idf[term]
        )
        unseen_lower_bound = size(array_except(terms, known_terms)) * self.unseen_idf**2
        return (
            known_upper_bound * (1 - min_fraction) >= unseen_lower_bound * min_fraction
        )

    def excerpts(self, terms: Column, min_cosine: float) -> Column:
        """Return the spans of ``terms`` that have a template's length and cover enough of its squared norm to match.

        Only spans around a template's anchors are checked: terms whose combined weight means any match must contain one.
        """
        min_fraction = _min_shared_norm_fraction(min_cosine)
        templates_by_anchor = defaultdict(list)
        template_lengths = {row.template: row.length for row in self._rows}
        for template_id, squared_weights in self._shares.items():
            remaining_fraction = 1.0
            for term in sorted(
                squared_weights,
                key=lambda term: len(term) * squared_weights[term],
                reverse=True,
            ):
                if remaining_fraction >= min_fraction:
                    templates_by_anchor[term].append(
                        f"struct({template_lengths[template_id]} AS length, {_to_sql_map(squared_weights)} AS shares)"
                    )
                    remaining_fraction -= squared_weights[term]
        entries = (
            f"'{term}', array({', '.join(templates)})"
            for term, templates in templates_by_anchor.items()
        )
        anchor_map = expr(f"map({', '.join(entries)})")

        def find_template_spans(pos: Column, template: Column) -> Column:
            length = template["length"]
            norm_fractions = template["shares"]

            def has_min_overlap(span: Column) -> Column:
                shared_terms = array_intersect(span, map_keys(norm_fractions))
                return (
                    aggregate(
                        shared_terms,
                        lit(0.0),
                        lambda acc, term: acc + norm_fractions[term],
                    )
                    >= min_fraction
                )

            spans = transform(
                sequence(pos - length + 1, pos),
                lambda start: _slice_array(terms, start, length),
            )
            spans = F.filter(
                spans, lambda span: (size(span) == length) & has_min_overlap(span)
            )
            return when(
                has_min_overlap(_slice_array(terms, pos - length + 1, 2 * length - 1)),
                spans,
            ).otherwise(array())

        def find_anchor_spans(term: Column, pos: Column) -> Column:
            spans = flatten(
                transform(
                    anchor_map[term],
                    lambda template: find_template_spans(pos, template),
                )
            )
            return when(term.isin(list(templates_by_anchor)), spans).otherwise(array())

        return flatten(transform(terms, find_anchor_spans))


def _to_sql_map(values: Mapping[str, float]) -> str:
    """Build a SQL map literal. Terms contain only letters, digits and dots, so they need no escaping."""
    return (
        "map("
        + ", ".join(f"'{term}', {value}D" for term, value in values.items())
        + ")"
    )


def _slice_array(items: Column, start: Column, length: Column | int) -> Column:
    """Return ``length`` items from ``start``, clipped to the array bounds.

    Avoids the built-in ``slice``, which copies the whole array when used inside a lambda.
    """
    indices = sequence(greatest(start, lit(0)), least(start + length, size(items)) - 1)
    return transform(indices, lambda pos: get(items, pos))


def _build_window_struct(
    text: Column, terms: Column, is_excerpt: bool = False
) -> Column:
    excerpt_length = size(terms) if is_excerpt else lit(0)
    return struct(
        text.alias("text"), terms.alias("terms"), excerpt_length.alias("excerpt_length")
    )


def _extract_candidate_windows(
    files: DataFrame, templates: _TemplateIndex, min_cosine: float
) -> DataFrame:
    """Return ``text`` and ``terms`` for every line, sentence, header, excerpt and whole licence file that could match."""
    lines = col("lines")
    line_terms = col("line_terms")
    line_has_key = col("keyed")

    def build_line_windows(line: Column, pos: Column) -> Column:
        header_lines, header_terms, key_flags = (
            _slice_array(column, pos, _HEADER_LINES)
            for column in (lines, line_terms, line_has_key)
        )
        header = array(
            _build_window_struct(array_join(header_lines, "\n"), flatten(header_terms))
        )
        sentences = transform(
            split(line, _SENTENCE_SPLIT_PATTERN),
            lambda sentence: _build_window_struct(sentence, _extract_terms(sentence)),
        )
        sentences = F.filter(
            sentences, lambda sentence: templates.has_key(sentence["terms"], min_cosine)
        )
        line_windows = concat(
            array(_build_window_struct(line, line_terms[pos])),
            F.filter(sentences, lambda sentence: sentence["text"] != line),
        )
        return (
            when(line_has_key[pos], concat(line_windows, header))
            .when(array_contains(key_flags, True), header)
            .otherwise(array())
        )

    tokenized = files.withColumn("lines", split("text", "\n")).withColumn(
        "line_terms", transform(lines, _extract_terms)
    )
    tokenized = tokenized.withColumn(
        "keyed",
        transform(line_terms, lambda terms: templates.has_key(terms, min_cosine)),
    )
    tokenized = tokenized.withColumn("all_terms", flatten(line_terms))
    file_window = array(_build_window_struct(col("text"), col("all_terms")))
    file_window = when(col("path").rlike(_LICENSE_FILE_PATTERN), file_window).otherwise(
        array()
    )
    excerpts = templates.excerpts(col("all_terms"), max(min_cosine, MIN_EXCERPT_COSINE))
    excerpts = transform(
        excerpts, lambda terms: _build_window_struct(lit(""), terms, is_excerpt=True)
    )
    windows = tokenized.select(
        *_FILE_KEYS,
        inline(
            concat(flatten(transform(lines, build_line_windows)), excerpts, file_window)
        ),
    )
    return windows.filter(templates.knows_enough(col("terms"), min_cosine))


def _match_windows(
    windows: DataFrame, templates: _TemplateIndex, min_cosine: float
) -> DataFrame:
    """Return the file keys and ``best`` template of each matching window. Duplicate windows are scored only once."""
    joined_terms = array_join("terms", " ")
    mentions_license = joined_terms.contains("licens") | btrim(
        "text", lit(_LINE_DECORATION)
    ).isin(templates.names)
    notices = windows.select(
        *_FILE_KEYS,
        mentions_license.alias("named"),
        "excerpt_length",
        joined_terms.alias("terms"),
    )
    notices = stage(
        notices.withColumn(
            "notice", md5(concat_ws(" ", "named", "excerpt_length", "terms"))
        )
    )
    best_matches = _find_best_matches(
        stage_compacted(notices.drop(*_FILE_KEYS).distinct()), templates, min_cosine
    )
    return lookup_join(
        notices.select(*_FILE_KEYS, "notice"), stage_compacted(best_matches), ["notice"]
    )


def _find_best_matches(
    notices: DataFrame, templates: _TemplateIndex, min_cosine: float
) -> DataFrame:
    """Join on shared terms to find the ``best`` template for each distinct ``notice`` that meets the cosine threshold."""
    group_cols = ["notice", "named", "excerpt_length"]
    terms = _count_terms(notices, group_cols, split("terms", " "))
    terms = lookup_join(
        terms, templates.postings.select("term", "idf").distinct(), ["term"], "left"
    )
    terms = terms.fillna({"idf": templates.unseen_idf}).select(
        *group_cols, "term", _l2_normalized_weight("notice").alias("weight")
    )
    terms_by_pair = lookup_join(terms, templates.postings, ["term"]).groupBy(
        *group_cols, "template", "license", "length"
    )
    similarities = terms_by_pair.agg(
        F.round(F.sum(col("weight") * col("template_weight")), _ROUND_DIGITS).alias(
            "cosine"
        ),
        count_if(~col("term").rlike(_DATE_TERM_PATTERN)).alias("shared"),
    )
    matches = similarities.filter(
        (col("cosine") >= min_cosine) & (col("named") | (col("shared") > 1))
    )
    matches = matches.filter(
        f"excerpt_length = 0 OR (excerpt_length = length AND cosine >= {MIN_EXCERPT_COSINE})"
    )
    best_match = F.max(
        struct(
            (col("license") != LOWEST_PRIORITY_LICENSE).alias("grants"),
            "cosine",
            "license",
        )
    )
    return matches.groupBy("notice").agg(best_match.alias("best"))
