"""Tests for license detection and inheritance from parent directories. All files are synthetic."""

from __future__ import annotations

import math
import re

from boardfoot.llm.license_scan import scan_licenses
from boardfoot.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    DISTINCTIVE_SENTENCES,
    load_full_texts,
)
from boardfoot.llm.queries import license_report
from boardfoot.sources.literals import create_dataframe
from tests.llm.corpus import read_test_rows, generate_text, with_clashing_columns
from tests.support import assert_same_rows, data_folder, physical_plan

WRAPPED_HEADER = """/*
 * Copyright 2020 Somebody. All rights reserved.
 *
 * This tool is free software; you can redistribute it and/or modify it under the
 * terms of the GNU Lesser General Public License as published by the Free Software
 * Foundation; either version 2.1 of the License, or (at your option) any later version.
 */
int main() {}"""

# Each entry is (path, text, expected license, path of the file that declares the license).
FILE_TREE = [
    ("repo/LICENSE.txt", DISTINCTIVE_SENTENCES["MIT"][0], "MIT", "repo/LICENSE.txt"),
    ("repo/main.c", "int main() {}", "MIT", "repo/LICENSE.txt"),
    ("./repo//a/b/c/deep.c", None, "MIT", "repo/LICENSE.txt"),
    (
        "repo/lib/COPYING",
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991",
        "GPL-2.0",
        "repo/lib/COPYING",
    ),
    ("repo/lib/x/util.c", "", "GPL-2.0", "repo/lib/COPYING"),
    ("repo/lib/own.c", WRAPPED_HEADER, "LGPL-2.1", "repo/lib/own.c"),
    (
        "repo/library/other.c",
        "// SPDX-License-Identifier: MPL-2.0",
        "MPL-2.0",
        "repo/library/other.c",
    ),
    ("repo/library/plain.c", "x", "MIT", "repo/LICENSE.txt"),
    ("repo/vague/LICENSE", "Ask us.", "MIT", "repo/LICENSE.txt"),
    ("tied/LICENSE-B", "License: MIT", "MIT", "tied/LICENSE-B"),
    ("tied/LICENSE-A", "License: ISC", "ISC", "tied/LICENSE-A"),
    ("tied/file", "Mit. Das ist mit the Haus.", "ISC", "tied/LICENSE-A"),
    (
        "long/essay",
        f"{generate_text(1, 100_000)}. Licensed under CC BY-NC 4.0. More words.",
        "CC-BY-NC-4.0",
        "long/essay",
    ),
    ("long/notes", "My driving license expired under the old rules.", None, None),
    (None, "Licensed under CC BY 4.0", "CC-BY-4.0", None),
    (None, None, None, None),
]


def create_files_df(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, rows, "doc_id long, path string, text string")
    )


def test_files_use_own_license_or_inherit_nearest(spark):
    indexed_files = [*enumerate(FILE_TREE), (1, FILE_TREE[1]), (None, FILE_TREE[5])]
    result_df = scan_licenses(
        create_files_df(
            spark, [(doc_id, *entry[:2]) for doc_id, entry in indexed_files]
        )
    )

    def build_expected_row(doc_id, path, _, name, license_path):
        return (
            doc_id,
            path,
            name,
            name and ("own" if license_path == path else "inherited"),
            license_path,
        )

    assert_same_rows(
        result_df.drop("score"),
        [build_expected_row(doc_id, *entry) for doc_id, entry in indexed_files],
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(result_df)
    )


def test_detects_notice_embedded_in_sentence(spark):
    expected_licenses = {
        "This project is licensed under the MIT License.": "MIT",
        "Copyright 2020 Acme, all rights reserved.": ALL_RIGHTS_RESERVED,
        "Photo by Jane Roe, licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Photo by Jane Roe, licensed under\nCC BY-NC-SA 4.0 since spring": "CC-BY-NC-SA-4.0",
        "This source code is licensed under the MIT license found in the LICENSE file in the root directory.": "MIT",
        "Copyright 2020 Acme Inc, all rights reserved, released under the MIT License.": "MIT",
        "Acme widgets follow GNU Lesser General Public License version 3 everywhere.": "LGPL-3.0",
        f"Acme widgets {generate_text(2, 40)} {DISTINCTIVE_SENTENCES['MIT'][0]} {generate_text(3, 40)}": "MIT",
        **{
            f"{generate_text(n, n)} licensed under Apache-2.0 {generate_text(4, 200)}": "Apache-2.0"
            for n in range(60, 140)
        },
        "We met under the MIT dome, where all rights were debated.": None,
        "Photo by Jane Roe from Paris, licensed under CC BY-SA 2.5 since spring.": None,
    }
    texts = list(expected_licenses)
    result_df = scan_licenses(
        create_files_df(spark, [(n, None, text) for n, text in enumerate(texts)])
    )
    assert {
        texts[row.doc_id]: row.license for row in result_df.collect()
    } == expected_licenses


def test_full_text_match_takes_precedence_over_shared_sentence(spark):
    texts = load_full_texts()
    assert {"LGPL-2.0", "Artistic-1.0-Perl", "MPL-1.1", "Python-2.0"} <= dict(
        texts
    ).keys()
    # Synthetic license text: the AGPL title followed by the GPL terms.
    texts.append(
        (
            "AGPL-3.0",
            f"{DISTINCTIVE_SENTENCES['AGPL-3.0'][0]}\n\n{dict(texts)['GPL-3.0'].partition('Preamble')[2]}",
        )
    )
    rows = [
        (n, f"{n}/LICENSE", f"(c) Acme. All rights reserved.\n\n{text}")
        for n, (_, text) in enumerate(texts)
    ]
    result_df = scan_licenses(
        create_files_df(
            spark, rows + [(n, f"{n}/main.c", "") for n in range(len(texts))]
        )
    )
    expected = [
        (n, name, origin)
        for n, (name, _) in enumerate(texts)
        for origin in ("own", "inherited")
    ]
    assert_same_rows(result_df.select("doc_id", "license", "origin"), expected)


def test_score_is_tf_idf_cosine_similarity(spark):
    templates = [("A", "alpha shared terms"), ("B", "beta shared terms")]
    result_df = scan_licenses(
        create_files_df(spark, [(1, "f", "Alpha alpha shared terms extra")]),
        templates,
        min_cosine=0.5,
    )
    rare_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    alpha_weight = (1 + math.log(2)) * rare_idf
    cosine = (
        (alpha_weight * rare_idf + 2)
        / math.hypot(alpha_weight, 1, 1, unseen_idf)
        / math.hypot(rare_idf, 1, 1)
    )
    assert_same_rows(result_df.select("license", "score"), [("A", cosine)])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_files_df(spark, [])).collect() == []


def test_report_assigns_license_exactly_when_notice_is_present(spark):
    license_by_phrase = {
        "mit license": "MIT",
        "apache license": "Apache-2.0",
        "general public license": "GPL-3.0",
        "cc by-nc": "CC-BY-NC-4.0",
        "rights reserved": ALL_RIGHTS_RESERVED,
    }
    license_by_doc_id = {
        row.doc_id: row.license
        for row in license_report(spark, data_folder("sf0.01")).collect()
    }
    for row in read_test_rows("documents"):
        declared_licenses = {
            name
            for phrase, name in license_by_phrase.items()
            if phrase in row["text"].lower().replace("!", "")
        }
        assert license_by_doc_id[row["doc_id"]] in (declared_licenses or {None})
