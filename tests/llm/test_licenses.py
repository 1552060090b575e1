import math
import re
import textwrap
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit

from studymart.llm.license_templates import FULL_TEXTS, TEMPLATES
from studymart.llm.licenses import scan_licenses
from tests.support import make_df, collect_tuples, get_physical_plan

LICENSE_FILES = {
    file.stem: file.read_text()
    for file in (Path(__file__).parent / "license_files").iterdir()
}


def make_files_df(spark, rows: list[tuple]):
    extra_columns = {
        name: lit(name) for name in ("directory", "license", "lines", "notice", "own")
    }
    return make_df(spark, "doc_id bigint, path string, text string", rows).withColumns(
        extra_columns
    )


def test_file_uses_own_license_or_inherits_from_nearest_ancestor(
    spark, nothing_is_small
):
    # Synthetic source tree.
    gpl_header = (
        "# This program is free software; you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation; either version 2 of the License, or\nimport os"
    )
    tree = {
        "app/LICENSE": (
            "Copyright (c) 2020 Kim. All rights reserved.\n\n" + TEMPLATES["MIT"][-1],
            "MIT",
            "own",
        ),
        "app/main.py": ("print(1)", "MIT", "app/LICENSE"),
        "/app//deep/er/empty.py": (None, "MIT", "app/LICENSE"),
        "app/tool.py": (gpl_header, "GPL-2.0", "own"),
        "app/tagged.c": ("// SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "own"),
        "app/story.txt": (
            "She lost her driving licence in the spring of that year.",
            "MIT",
            "app/LICENSE",
        ),
        "app/long.txt": (
            "a line\n" * 50_000 + "Licenced under CC BY-SA 4.0",
            "CC-BY-SA-4.0",
            "own",
        ),
        "app/vendor/COPYING.txt": (
            "Apache License\nVersion 2.0, January 2004\n",
            "Apache-2.0",
            "own",
        ),
        "app/vendor/lib/x.py": ("", "Apache-2.0", "app/vendor/COPYING.txt"),
        "app/vendored/LICENSE": ("ask the author", "MIT", "app/LICENSE"),
        "app/vendored/y.py": ("", "MIT", "app/LICENSE"),
        "apple/z.py": ("", None, None),
        None: ("All rights reserved.", "LicenseRef-All-Rights-Reserved", "own"),
    }
    rows = [
        (i or None, path, text) for i, (path, (text, _, _)) in enumerate(tree.items())
    ]
    licenses_df = scan_licenses(make_files_df(spark, 2 * rows))
    actual = [
        (row.path, row.license, "own" if row.basis == "own" else row.found_in)
        for row in licenses_df.collect()
    ]
    assert Counter(actual) == Counter(
        (path, *expected) for path, (_, *expected) in tree.items()
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(licenses_df)
    )


def test_cosine_similarity_matches_reference_and_root_license_is_inherited(spark):
    templates = {
        "One": ["license to sail the sea"],
        "Two": ["license to fish the lake and the sea"],
    }
    notice = "license to fish fish the sea daily"
    texts = [(name, variants[0]) for name, variants in templates.items()]
    texts += [(name, f"spdx license identifier {name.lower()}") for name in templates]

    def compute_tfidf(text: str) -> dict[str, float]:
        doc_freq = {
            term: sum(term in template.split() for _, template in texts)
            for term in text.split()
        }
        idf = {
            term: 1 + math.log((1 + len(texts)) / (1 + count))
            for term, count in doc_freq.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in Counter(text.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    best_match = max(
        (
            sum(
                w * compute_tfidf(text).get(t, 0)
                for t, w in compute_tfidf(notice).items()
            ),
            name,
        )
        for name, text in texts
    )
    licenses_df = scan_licenses(
        make_files_df(spark, [(1, "LICENSE", notice), (2, "a/b/c", "")]),
        templates,
        min_cosine=0.1,
    )
    assert (
        collect_tuples(licenses_df.select("cosine", "license"))
        == [(pytest.approx(best_match[0], abs=1e-6), best_match[1])] * 2
    )


def test_detects_every_template_and_handles_empty_input(spark):
    rows = [
        (0, f"{name}/{i}", text)
        for name, variants in TEMPLATES.items()
        for i, text in enumerate(variants)
    ]
    assert all(
        row.path.startswith(f"{row.license}/")
        for row in scan_licenses(make_files_df(spark, rows)).collect()
    )
    assert collect_tuples(scan_licenses(make_files_df(spark, []))) == []


def detect_text_licenses(spark, texts) -> dict[str, str | None]:
    licenses_df = scan_licenses(
        make_files_df(
            spark, [(doc_id, "file", text) for doc_id, text in enumerate(texts)]
        )
    )
    return dict(zip(texts, (row.license for row in sorted(licenses_df.collect()))))


def test_real_license_files_are_detected_and_inherited(spark):
    rows = [(0, f"{name}/LICENSE", text) for name, text in LICENSE_FILES.items()]
    rows += [(1, f"{name}/src/main.c", "") for name in LICENSE_FILES]
    actual = {
        row.path: row.license
        for row in scan_licenses(make_files_df(spark, rows)).collect()
    }
    assert actual == {path: path.split("/")[0] for _, path, _ in rows}


def test_detects_notices_with_any_prefix_and_ignores_dates_and_incidental_words(spark):
    # Synthetic file contents.
    expected = {
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL-2.0",
        "CC0 1.0 Universal": "CC0-1.0",
        "Unlicense": "Unlicense",
        "MIT": "MIT",
        "Mit oder ohne Zucker?\nMit.": None,
        "Minutes of the meeting\nJanuary 2004": None,
        "29 June 2007": None,
    }
    assert detect_text_licenses(spark, expected) == expected


def test_detects_notice_embedded_in_longer_line(spark):
    # Synthetic file contents.
    prose = "the ferry left the harbour long before dawn and nobody waved " * 3
    expected = {
        "# Copyright 2020 Acme Widgets Inc. Licensed under the MIT License.": "MIT",
        "# Copyright 2020 Acme Widgets Inc. MIT License.": "MIT",
        "Home | About | 2020 Acme Widgets Inc, all rights reserved": "LicenseRef-All-Rights-Reserved",
        f"{prose}. Licensed under the Apache License, Version 2.0. {prose}": "Apache-2.0",
        f"{prose * 1000}released under the MIT license {prose}": "MIT",
        f"{prose}licensed under CC\nBY-NC 4.0 {prose}": "CC-BY-NC-4.0",
        f"{prose}and she sold all the rights to her story {prose}": None,
        "KOMM! MIT! UNS!": None,
    }
    expected |= {
        " ".join(LICENSE_FILES[name].split()): name
        for name in ("BSD-3-Clause", "MPL-2.0")
    }
    assert detect_text_licenses(spark, expected) == expected


def test_licenses_match_brute_force_window_scoring(spark):
    def tokenize(text: str) -> list[str]:
        return re.findall(
            r"[a-z]+|\d+(?:\.\d+)?", re.sub(r"(?<=\d)\.0\b", "", text.lower())
        )

    def compute_tfidf(words: list[str]) -> dict[str, float]:
        idf = {
            term: 1 + math.log((1 + len(templates)) / (1 + doc_freq[term]))
            for term in words
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in Counter(words).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_matches(text: str):
        lines, words = text.split("\n"), tokenize(text)
        segments = [*lines, *("\n".join(lines[i : i + 3]) for i in range(len(lines)))]
        segments += [
            sentence for line in lines for sentence in re.split(r"(?<=[.!?;|])\s", line)
        ]
        windows = [
            (
                compute_tfidf(tokenize(segment)),
                "licens" in segment.lower() or segment.strip() in TEMPLATES,
                0.6,
            )
            for segment in segments
        ]
        for name, template in templates:
            template_vector, n = compute_tfidf(tokenize(template)), len(
                tokenize(template)
            )
            sliding_windows = [
                (compute_tfidf(words[i : i + n]), False, 0.85)
                for i in range(len(words) - n + 1)
            ]
            for window, mentions_license, min_cosine in windows + sliding_windows:
                cosine = round(
                    sum(
                        weight * template_vector.get(term, 0)
                        for term, weight in window.items()
                    ),
                    6,
                )
                if cosine >= min_cosine and (
                    mentions_license
                    or len(window.keys() & template_vector.keys() - date_terms) > 1
                ):
                    yield not name.endswith("Reserved"), cosine, name

    templates = [
        (name, text)
        for name, variants in TEMPLATES.items()
        for text in (*variants, f"SPDX-License-Identifier: {name}")
    ]
    doc_freq = Counter(
        term for _, template in templates for term in set(tokenize(template))
    )
    date_terms = {
        "19",
        "29",
        "1991",
        "2004",
        "2007",
        "january",
        "may",
        "june",
        "november",
    }
    # Add noise to the notices by dropping words and inserting unrelated words and line breaks.
    rng, texts = Random(1), []
    for _, template in templates * 6:
        words = [word for word in template.split() if rng.random() < 0.8]
        for _ in range(rng.randint(0, 6)):
            words.insert(
                rng.randint(0, len(words)),
                rng.choice(["ferry", "dawn.", "the", "of", "\n", "\n"]),
            )
        texts.append(rng.choice(["", "old grey stone walls "]) + " ".join(words))
    expected = [
        max(find_matches(text), default=(None, None, None))[1:] for text in texts
    ]
    assert 50 < sum(name is None for _, name in expected) < len(texts) - 50
    licenses_df = scan_licenses(
        make_files_df(
            spark, [(doc_id, "file", text) for doc_id, text in enumerate(texts)]
        )
    )
    assert [
        (row.cosine, row.license) for row in sorted(licenses_df.collect())
    ] == expected


def test_rewrapped_license_with_copyright_line_matches_full_text(spark):
    # The copyright holder is fictional.
    texts = {
        name: f"Copyright (c) 2020 Acme Widgets\n\n{textwrap.fill(text, 60)}"
        for name, text in FULL_TEXTS.items()
    }
    rows = [(0, f"{name}/LICENSE", text) for name, text in texts.items()]
    apache_body = (
        FULL_TEXTS["Apache-2.0"].split("1. Definitions.")[1].split("END OF TERMS")[0]
    )
    rows.append((0, "Apache-2.0/COPYING", apache_body))
    actual = {
        row.path: (row.license, row.cosine > 0.9)
        for row in scan_licenses(make_files_df(spark, rows)).collect()
    }
    assert actual == {path: (path.split("/")[0], True) for _, path, _ in rows}
