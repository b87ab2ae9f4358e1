"""Tests for license matching against a dense-vector reference, and directory inheritance. All files are synthetic."""

import math
import re
import textwrap
import time
from collections import Counter
from functools import cache
from pathlib import PurePosixPath

import pytest
import regex

from foldwise.llm import jobs, licenses
from foldwise.llm.license_passages import NOTICE_WORDS, SENTENCE_BREAK, LicensePatterns
from foldwise.llm.license_templates import CUES, FALLBACK_LICENSE, TEMPLATES
from foldwise.llm.licenses import LICENSE_FILE, UNKNOWN, match_passages, scan_licenses
from foldwise.session import small_frame
from tests.helpers import get_executed_plan, collect_sorted_tuples
from tests.llm.helpers import prose, read_table_rows, with_clashing_columns

FILES_SCHEMA = "doc_id long, path string, text string"


def make_source_with_header(text):
    return textwrap.indent(textwrap.fill(text, 76), "# ") + "\nprint('hello')\n"


def terms(text):
    words = text.lower().replace("-", " ").replace(":", "").split()
    return Counter(
        words + [f"{first} {second}" for first, second in zip(words, words[1:])]
    )


def test_cosine_similarity_matches_dense_reference(spark):
    templates = {
        "open": ["use it as you like", "you may copy copy it"],
        "shut": ["you may not use it"],
        "pay": ["pay us"],
    }
    texts_by_license = {
        name: [f"SPDX-License-Identifier: {name}", *texts]
        for name, texts in templates.items()
    }
    license_count_by_term = Counter(
        term
        for texts in texts_by_license.values()
        for term in set().union(*map(terms, texts))
    )

    def compute_tfidf(text):
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / license_count_by_term.get(t, 3)))
            for t, n in terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(passage):
        similarities = (
            (
                sum(
                    weight * compute_tfidf(text).get(term, 0)
                    for term, weight in compute_tfidf(passage).items()
                ),
                name,
            )
            for name, texts in texts_by_license.items()
            for text in texts
        )
        return max(similarities)

    passages = [
        "You may not use it ever",
        "copy it as you like you may",
        "pay pay us now",
        "unrelated words",
    ]
    matches = match_passages(
        small_frame(spark, enumerate(passages), "passage_id int, passage string"),
        templates,
        0.1,
    )
    expected = [
        (n, name, pytest.approx(similarity))
        for n, (similarity, name) in enumerate(map(find_best_match, passages[:3]))
    ]
    assert collect_sorted_tuples(matches, "passage_id", "license", "score") == expected


def test_identifies_licenses_in_wrapped_headers_and_notices(spark):
    texts = {
        name: make_source_with_header(f"Copyright 2020 Jo Doe. {variants[-1]}")
        for name, variants in TEMPLATES.items()
    }
    notices = [
        (
            "GPL-2.0",
            "This work is licensed under the GNU General Public Licence, version 2.",
        ),
        ("CC-BY-NC-4.0", "LICENSED UNDER CC BY-NC 4.0!"),
        ("ISC", "// SPDX-License-Identifier: ISC"),
        (
            "MIT",
            "All rights reserved.\nThis package is released under the MIT License.",
        ),
        (
            None,
            "He lost his driving license under the old bridge and asked permission to look.",
        ),
    ]
    cases = [
        *texts.items(),
        *(
            (name, f"{prose(0, 50)}\n{notice}\n{prose(1, 50)}")
            for name, notice in notices
        ),
    ]
    result = scan_licenses(
        small_frame(
            spark,
            [(n, f"src/{n}.py", text) for n, (_, text) in enumerate(cases)],
            FILES_SCHEMA,
        )
    )
    assert [name for _, name in collect_sorted_tuples(result, "doc_id", "license")] == [
        name for name, _ in cases
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result)
    )


def test_long_license_file_is_identified_by_opening_text_not_later_mentions(spark):
    clauses = "".join(f"  {n}. This License says {prose(n, 40)}\n\n" for n in range(12))
    agpl_mention = "under the GNU Affero General Public License, version 3\n\n"
    texts = {
        "GPL-2.0": f"GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n{clauses}{agpl_mention}",
        "GPL-3.0": f"GNU GENERAL PUBLIC LICENSE\r\n  Version 3, 29 June 2007\r\n\r\n{agpl_mention}{clauses}",
        "LGPL-2.1": f"\nGNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999\n\n{clauses}{agpl_mention}",
        "BSD-3-Clause": f"Copyright Jo Doe\n\n{TEMPLATES['BSD-3-Clause'][-1]} And more.\n\n{clauses}MIT License\n",
    }
    files = small_frame(
        spark,
        [(n, f"{n}/COPYING", text) for n, text in enumerate(texts.values())],
        FILES_SCHEMA,
    )
    assert [
        name
        for _, name in collect_sorted_tuples(scan_licenses(files), "doc_id", "license")
    ] == list(texts)


def test_detects_header_with_keyword_only_on_middle_line(spark):
    header = (
        TEMPLATES["MPL-2.0"][-1]
        .replace(" License,", "\n# License,")
        .replace(" file,", "\n# file,")
    )
    text = f"# Part of a thing\n#\n# {header}\n\nimport os\n"
    assert (
        scan_licenses(small_frame(spark, [(0, "a.py", text)], FILES_SCHEMA))
        .first()
        .license
        == "MPL-2.0"
    )


def test_inherits_license_from_nearest_ancestor_directory(spark):
    cases_by_path = {
        "repo/LICENSE": (TEMPLATES["MIT"][-1], "MIT", "license_file", "repo/LICENSE"),
        "repo/a/b/c.py": ("", "MIT", "inherited", "repo/LICENSE"),
        "repo/own.py": (
            "All rights reserved.",
            FALLBACK_LICENSE,
            "header",
            "repo/own.py",
        ),
        "repo/lib/COPYING.txt": (
            TEMPLATES["GPL-3.0"][-1],
            "GPL-3.0",
            "license_file",
            "repo/lib/COPYING.txt",
        ),
        "repo/lib/LICENSE-notes": (
            "Ask us.",
            UNKNOWN,
            "license_file",
            "repo/lib/LICENSE-notes",
        ),
        "/repo//lib/./deep/x.c": (None, "GPL-3.0", "inherited", "repo/lib/COPYING.txt"),
        "repo/library/license.py": ("pass", "MIT", "inherited", "repo/LICENSE"),
        "repo/odd/licence.md": (
            "Our own terms.",
            UNKNOWN,
            "license_file",
            "repo/odd/licence.md",
        ),
        "repo/odd/y.c": ("", UNKNOWN, "inherited", "repo/odd/licence.md"),
        "dual/LICENSE-MIT": ("MIT License", "MIT", "license_file", "dual/LICENSE-MIT"),
        "dual/LICENSE-ISC": ("ISC License", "ISC", "license_file", "dual/LICENSE-ISC"),
        "dual/z.c": ("", "ISC", "inherited", "dual/LICENSE-ISC"),
        "repository/z.c": ("", None, "none", None),
    }
    files = small_frame(
        spark,
        [(n, path, entry[0]) for n, (path, entry) in enumerate(cases_by_path.items())],
        FILES_SCHEMA,
    )
    actual = collect_sorted_tuples(
        scan_licenses(files), "path", "license", "origin", "license_path"
    )
    assert actual == sorted((path, *entry[1:]) for path, entry in cases_by_path.items())


def test_file_with_own_terms_does_not_inherit_license(spark):
    cases = [
        *(
            (UNKNOWN, f"// SPDX-License-Identifier: {spdx_id}\nint x;")
            for spdx_id in ("BUSL-1.1", "SSPL-1.0", "Zlib", "MIT-0")
        ),
        (UNKNOWN, "# SPDX-License-Identifier: MIT AND BUSL-1.1"),
        ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-only */\n#include <stdio.h>"),
        (
            UNKNOWN,
            "Proprietary and confidential. No license is granted. Do not redistribute.",
        ),
        (
            UNKNOWN,
            "Copyright Acme. Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
        (UNKNOWN, "This source code is the confidential property of Acme."),
        (UNKNOWN, "Written for Acme, it may not be reproduced or distributed."),
        (
            UNKNOWN,
            "You may not use, copy, modify or sell this software without a written agreement with Acme.",
        ),
        (UNKNOWN, "By Acme. Redistribution is not permitted."),
        (UNKNOWN, "CONFIDENTIAL - do not share"),
        (
            "GPL-2.0",
            f"{TEMPLATES['GPL-2.0'][-1]}\n\nYou may not copy the Program except as this License provides.",
        ),
        (UNKNOWN, "This file is not licensed under the MIT License."),
        (UNKNOWN, "# This file is not\n# licensed under the MIT License."),
        (
            UNKNOWN,
            "Licensed under the Business Source License 1.1. Parts are licensed under the MIT License.",
        ),
        (
            UNKNOWN,
            "All rights reserved. Licensed under the Server Side Public License, version 1.",
        ),
        (UNKNOWN, "Licensed under the Apache License, Version 1.1."),
        (UNKNOWN, f"{TEMPLATES['MIT'][-1]}\n\nThe Commons Clause applies as well."),
        (
            UNKNOWN,
            "This work is licensed under a Creative Commons Attribution-ShareAlike 2.5 License.",
        ),
        (
            "CC-BY-SA-3.0",
            "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        ),
        (
            "GPL-3.0",
            f"{prose(0, 400)}This work is licensed under the GNU General Public License, version 3.",
        ),
        ("GPL-3.0", f"{prose(0, 400).replace('.', '')}{TEMPLATES['GPL-3.0'][-1]}"),
        (
            "GPL-3.0",
            "Parser by Jo Doe, distributed under the terms of the GNU General Public License v3 like its kin.",
        ),
        (
            "MIT",
            "Use of this code is governed by the license that can be found in the LICENSE file.",
        ),
        ("MIT", "# Copyright 2020 Jo Doe\ndef check_permission(user): pass"),
    ]
    rows = [
        (-1, "LICENSE", TEMPLATES["MIT"][-1]),
        *((n, f"src/{n}.c", text) for n, (_, text) in enumerate(cases)),
    ]
    actual = collect_sorted_tuples(
        scan_licenses(small_frame(spark, rows, FILES_SCHEMA)),
        "doc_id",
        "license",
        "origin",
    )[1:]
    assert [row[1] for row in actual] == [name for name, _ in cases]
    assert [row[2] for row in actual] == ["header"] * (len(cases) - 2) + [
        "inherited"
    ] * 2


def test_usage_restrictions_block_inheritance_but_ordinary_comments_do_not(spark):
    restrictions = [
        *(
            "This code may only be used by Acme customers.",
            "For evaluation purposes only.",
            "Provided under NDA.",
        ),
        *(
            "Use of this file requires a paid subscription.",
            "You may not sell this software.",
            "Not for resale.",
        ),
        *(
            "Subject to the Acme End User Agreement.",
            "Academic use only; contact us for other uses.",
        ),
        *(
            "Reverse engineering is forbidden.",
            "Property of Acme Corp. Not to be shared outside the company.",
        ),
        *("Usage is governed by the Acme Terms of Service.", "Free for personal use."),
        *(
            "Must not be used to train machine learning models.",
            "Copying requires written consent of the author.",
        ),
    ]
    rights_reserved = [
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ]
    code_comments = [
        *(
            "This function may not return null.",
            "Do not edit: generated file.",
            "For testing purposes only.",
        ),
        *(
            "The buffer must not be shared outside the thread.",
            "Held-out rows must not be used to train the model.",
        ),
        *(
            "Lists the customers who gave their consent.",
            "Copying is forbidden, so the constructor is deleted.",
        ),
    ]
    texts = [
        f"# {text}\n\nimport os\n"
        for text in restrictions + rights_reserved + code_comments
    ]
    rows = [
        (-1, "LICENSE", TEMPLATES["MIT"][-1]),
        *((n, f"src/{n}.py", text) for n, text in enumerate(texts)),
    ]
    actual = [
        name
        for _, name in collect_sorted_tuples(
            scan_licenses(small_frame(spark, rows, FILES_SCHEMA)), "doc_id", "license"
        )[1:]
    ]
    assert actual == [UNKNOWN] * len(restrictions) + [FALLBACK_LICENSE] * len(
        rights_reserved
    ) + ["MIT"] * len(code_comments)


def test_detects_multi_paragraph_license_after_long_preamble(spark):
    copyright_lines = "".join(
        f"Copyright {1990 + n} {prose(n, 30)}\n\n" for n in range(40)
    )
    names = ["BSD-2-Clause", "BSD-3-Clause", "MIT"]
    texts = [
        copyright_lines
        + re.sub(r"(?<=[.:]) ", "\n\n", TEMPLATES[name][-1])
        + "\n\n"
        + copyright_lines
        for name in names
    ]
    files = small_frame(
        spark, [(n, f"{n}.txt", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    assert collect_sorted_tuples(scan_licenses(files), "license", "score") == [
        (name, 1) for name in names
    ]


def test_scan_time_scales_linearly_with_notice_count(spark):
    def time_scan(n_lines):
        text = "".join(
            f"Part {n % 100} is licensed under the ISC License{'.' * (n % 2)}\n"
            for n in range(n_lines)
        )
        start = time.monotonic()
        assert (
            scan_licenses(small_frame(spark, [(0, "NOTICES", text)], FILES_SCHEMA))
            .first()
            .license
            == "ISC"
        )
        return time.monotonic() - start

    assert 8 * time_scan(5000) > time_scan(40_000)


def tokenize_words(text):
    text = re.sub(
        r"(?:\b|(?<=gpl))v\.? ?(?=\d)",
        " version ",
        text.lower().replace("licenc", "licens"),
    )
    return regex.findall(
        r"\pL[\pL\d]*|\d+(?:\.\d+)?", re.sub(r"(?<=\d)\.0\b", "", text)
    )


LICENSE_TEXTS = [
    (name, text)
    for name, texts in TEMPLATES.items()
    for text in (f"SPDX-License-Identifier: {name}", *texts)
]
LICENSE_TERM_PAIRS = {
    (name, term)
    for name, text in LICENSE_TEXTS
    for term in terms(" ".join(tokenize_words(text)))
}
LICENSE_COUNT_BY_TERM = Counter(term for _, term in LICENSE_TERM_PAIRS)


@cache
def dense_vector(text):
    term_counts = terms(" ".join(tokenize_words(text)))
    n_licenses = len(TEMPLATES)
    weights = {
        t: (1 + math.log(n))
        * (1 + math.log(n_licenses / LICENSE_COUNT_BY_TERM.get(t, n_licenses)))
        for t, n in term_counts.items()
    }
    return {
        term: weight / math.hypot(*weights.values()) for term, weight in weights.items()
    }


def extract_key_terms(template):
    words = tokenize_words(template)
    if len(words) > NOTICE_WORDS:
        return re.findall(r"version [\d.]+", " ".join(words))[:1]
    rarest_word = min(
        (word for word in words if word[0].isalpha()), key=LICENSE_COUNT_BY_TERM.get
    )
    return [word for word in words if word[0].isdigit()][:1] + [rarest_word]


@cache
def dense_match(passage):
    passage_vector = dense_vector(passage)
    similarities = [
        (
            sum(x * passage_vector.get(t, 0) for t, x in dense_vector(text).items()),
            name,
            text,
        )
        for name, text in LICENSE_TEXTS
    ]
    candidates = sorted(
        (name == FALLBACK_LICENSE, -round(score, 9), name, text)
        for score, name, text in similarities
        if score >= 0.7
    )
    has_key_terms = any(
        name == candidates[0][2]
        and passage_vector.keys() >= set(extract_key_terms(text))
        for _, _, name, text in candidates
    )
    return candidates[0][:3] if has_key_terms else None


def reference_detect_license(path, text):
    patterns = LicensePatterns(TEMPLATES)
    is_license_file = re.search(LICENSE_FILE, path)
    sentences = [
        segment
        for segment in regex.split(SENTENCE_BREAK, text.lower())
        if regex.search(r"\pL", segment)
    ]
    keyword_sentences = {
        n: sentence
        for n, sentence in enumerate(sentences)
        if any(keyword in sentence for keyword in CUES)
    }
    passages = [(text, 0, len(sentences))] if is_license_file else []
    for n, sentence in keyword_sentences.items():
        grants = [
            f"licensed under {name}"
            for name in regex.findall(patterns.granted.replace(r"\z", "$"), sentence)
        ]
        passages += [(part, n, n) for part in (*sentence.split("\n"), *grants)]
        passages += [
            ("\n".join(sentences[n : end + 1]), n, end)
            for end in range(n, min(n + 9, len(sentences)))
        ]
    matches = [
        (*passage_match, start, end)
        for passage, start, end in passages
        if (passage_match := dense_match(passage))
    ]
    earliest_end = min(
        (end for is_fallback, *_, end in matches if not is_fallback), default=math.inf
    )
    best_match = min(
        (match for match in matches if match[3] <= earliest_end), default=None
    )
    statement_indices = [
        n
        for n, sentence in keyword_sentences.items()
        if regex.search(patterns.statement, sentence)
    ]
    if "proprietary" in text.lower() or (
        statement_indices
        and (not best_match or best_match[0] or statement_indices[0] < best_match[3])
    ):
        return UNKNOWN, 0
    return (
        (best_match[2], pytest.approx(-best_match[1]))
        if best_match
        else (UNKNOWN, 0) if is_license_file else None
    )


def test_job_matches_reference_detection_and_inheritance(spark, small_dir, tmp_path):
    docs = read_table_rows(small_dir, "documents")
    files = {
        f"{row['source']}/{n % 3}/{n % 5}/{n}": row["text"]
        for n, row in enumerate(docs)
    }
    license_texts = [
        *(texts[-1] for texts in TEMPLATES.values()),
        "Ask us.",
        "Proprietary and confidential.",
    ]
    directories = sorted(
        {
            str(directory)
            for path in files
            for directory in PurePosixPath(path).parents[:-1]
        }
    )
    files |= {
        f"{directory}/LICENSE": text
        for directory, text in zip(directories[::7], license_texts)
    }
    files["unlicensed/0/note"] = prose(0, 40)
    declared_licenses = {
        path: reference_detect_license(path, text) for path, text in files.items()
    }

    def resolve_expected_license(path):
        if declared_licenses[path]:
            return (
                *declared_licenses[path],
                path,
                "license_file" if path.endswith("LICENSE") else "header",
            )
        ancestor_files = [
            license_path
            for directory in PurePosixPath(path).parents
            if (license_path := f"{directory}/LICENSE") in files
        ]
        return (
            (*declared_licenses[ancestor_files[0]], ancestor_files[0], "inherited")
            if ancestor_files
            else (None, None, None, "none")
        )

    rows = [
        (n, text, *path.split("/", 1)) for n, (path, text) in enumerate(files.items())
    ]
    input_df = small_frame(
        spark, rows, "doc_id long, text string, source string, path string"
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_tuples(jobs.document_licenses(spark, str(tmp_path)))
    assert actual == [
        (n, path, *resolve_expected_license(path)) for n, path in enumerate(files)
    ]
    assert {row[-1] for row in actual} == {
        "header",
        "license_file",
        "inherited",
        "none",
    }


def test_handles_edge_case_rows(spark):
    trailing_notice_text = prose(0, 200_000) + "\nReleased under the MIT License."
    rows = [
        (None, None, None),
        (1, None, trailing_notice_text),
        (2, "LICENSE", "ISC License"),
        *[(3, "a/b", "")] * 2,
        (4, "", ""),
    ]
    files = with_clashing_columns(small_frame(spark, rows, FILES_SCHEMA))
    actual = collect_sorted_tuples(scan_licenses(files), "doc_id", "license")
    assert actual == [(None, None), (1, "MIT"), (2, "ISC"), (3, "ISC"), (4, None)]
    assert scan_licenses(files.limit(0)).count() == 0


def test_match_partition_count_scales_with_text_size(spark, monkeypatch):
    monkeypatch.setattr(licenses, "CHARACTERS_PER_TASK", 180)
    monkeypatch.setattr(licenses, "core_count", lambda spark: 1)
    passages = spark.range(130).selectExpr(
        "id AS passage_id", "'use it as you like' AS passage"
    )
    matches = match_passages(
        passages, {"open": ["use it as you like"], "pay": ["pay us"]}, 0.7
    )
    assert matches.rdd.getNumPartitions() == 13
    assert collect_sorted_tuples(matches.groupBy("license").count()) == [("open", 130)]
