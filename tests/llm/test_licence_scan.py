"""Tests for sentence-based licence detection. The authors named in the notices are fictional."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailwatch.errors import ConfigError
from tailwatch.llm.licence_rules import (
    LEGAL_WORDING_PATTERN,
    LEGAL_KEYWORDS,
    SENTENCE_PATTERNS,
    LicenceRule,
)
from tailwatch.llm.licence_scan import scan_licences
from tailwatch.llm.queries import licence_notices
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, collect_results

ADDED_COLUMNS = "licences", "category", "sentence_ids", "n_unknown"
BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n *    copyright notice.",
    "3. Neither the name of Nobody nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.",
]
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."
    "\n\nThe above copyright notice and this permission notice shall be included in all copies.\n\n"
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
GNU = (
    "# This program is free software: you can redistribute it and/or modify\n# it under the terms"
    " of the GNU Lesser General Public License as published by\n# the Free Software Foundation,"
    " either version 2.1 of the License, or\n# (at your option) any later version."
)
NOTICES = {
    "Copyright (c) 2020 Nobody. All rights reserved.\n * "
    + "\n * ".join(BSD): (
        ["All-Rights-Reserved", "BSD-3-Clause"],
        "permissive",
    ),
    "\n".join(BSD[:3]): (["BSD-2-Clause"], "permissive"),
    "\n".join(BSD[::-1]): ([], "unknown"),
    " One. Two. Three. ".join(BSD): ([], "unknown"),
    MIT: (["MIT"], "permissive"),
    GNU: (["LGPL-2.1-or-later"], "weak_copyleft"),
    "RELEASED under the\nMIT licence! Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "// SPDX-License-Identifier: Apache-2.0": (["Apache-2.0"], "permissive"),
    "Distributed under GPLv3.": (["GPL-3.0"], "copyleft"),
    "This is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Available under CC BY 4.0. Art is licensed under a Creative Commons"
    " Attribution-NonCommercial-ShareAlike 3.0 License.": (
        ["CC-BY-4.0", "CC-BY-NC-SA-3.0"],
        "non_commercial",
    ),
    "Words. " * 20_000
    + "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "I studied at MIT and lost my driving licence.": ([], "unknown"),
    "Nothing legal is said here.": ([], "none"),
}


def test_classifies_notices_and_edge_case_rows(spark):
    rows = [*enumerate(NOTICES), *EDGE_CASE_ROWS]
    results = collect_results(
        scan_licences(make_documents_df(spark, rows)), *ADDED_COLUMNS
    )
    assert len(results) == len(rows)
    for row in results:
        assert (row["licences"], row["category"]) == NOTICES.get(
            row["text"], ([], "none")
        )
        assert row["n_unknown"] == row["sentence_ids"].count("unknown")
    [mit_sentence_ids] = [row["sentence_ids"] for row in results if row["text"] == MIT]
    assert mit_sentence_ids == ["mit_permission", "mit_keep_notice", "as_is"]


def test_detects_informal_notices_with_and_without_keyword_prefilter(spark):
    informal_notices = {
        "Released under MIT.": (["MIT"], "permissive"),
        "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
        "Available under BSD-3-Clause.": (["BSD-3-Clause"], "permissive"),
        "Published under MPL-2.0.": (["MPL-2.0"], "weak_copyleft"),
        "Available under CC\nBY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
        "\n".join(BSD).split(" without specific")[0]: (["BSD-3-Clause"], "permissive"),
        'The software is provided "as is".': ([], "unknown"),
        "In no event\nshall Nobody be liable.": ([], "unknown"),
        "You should have received a copy of the GNU FDL.": ([], "unknown"),
        "Released under GPLv2. Or, at your option, any later version.": (
            ["GPL-2.0-or-later"],
            "copyleft",
        ),
    }
    docs = make_documents_df(spark, [*enumerate(NOTICES | informal_notices)])
    prefiltered, full_scan = (
        {
            row["text"]: row
            for row in collect_results(
                scan_licences(docs, legal_words=keywords), *ADDED_COLUMNS
            )
        }
        for keywords in (LEGAL_KEYWORDS, [""])
    )
    assert prefiltered == full_scan
    for text, expected in informal_notices.items():
        assert (
            prefiltered[text]["licences"],
            prefiltered[text]["category"],
        ) == expected


@pytest.mark.parametrize("name", [*SENTENCE_PATTERNS, "unknown"])
@settings(max_examples=25, deadline=None, derandomize=True)
@given(data=st.data())
def test_every_pattern_match_contains_a_legal_keyword(name, data):
    sentence = data.draw(
        st.from_regex(
            SENTENCE_PATTERNS.get(name, LEGAL_WORDING_PATTERN), fullmatch=True
        )
    )
    # Only alphabetic keywords are guaranteed to be the same in the raw and normalised text.
    assert any(keyword in sentence for keyword in LEGAL_KEYWORDS if keyword.isalpha())


def test_ignores_or_later_outside_licence_notices(spark):
    cases = {
        "Sooner or later it rains under the bridge.": ([], "none"),
        "Released under GPLv2. Needs Python 3 or later.": (["GPL-2.0"], "copyleft"),
        "Released under GPLv2 or later.": (["GPL-2.0-or-later"], "copyleft"),
    }
    results = collect_results(
        scan_licences(make_documents_df(spark, [*enumerate(cases)])), *ADDED_COLUMNS
    )
    assert {row["text"]: (row["licences"], row["category"]) for row in results} == cases


def test_custom_patterns_do_not_require_legal_keywords(spark):
    docs = make_documents_df(spark, [(1, "Ask us first.")])
    result_df = scan_licences(
        docs, {"ask": "ask us first"}, [LicenceRule("House", "proprietary", "ask")]
    )
    assert collect_results(result_df, *ADDED_COLUMNS)[0]["licences"] == ["House"]


def test_rules_are_configurable(spark):
    custom_patterns = {"ask": "ask for permission", "pay": "pay for a license"}
    rules = [LicenceRule("House", "proprietary", "ask pay")]
    docs = make_documents_df(
        spark, [(1, "Ask for permission. Then pay for a licence.")]
    )
    assert collect_results(scan_licences(docs, custom_patterns, rules), *ADDED_COLUMNS)[
        0
    ]["licences"] == ["House"]
    assert (
        collect_results(
            scan_licences(make_documents_df(spark, []), custom_patterns, rules),
            *ADDED_COLUMNS,
        )
        == []
    )
    with pytest.raises(ConfigError, match="unknown sentences"):
        scan_licences(docs, rules=rules)


def test_query_matches_expected_corpus_licences(spark, corpus_dir, corpus_rows):
    licence_phrases = {
        "MIT": "released under the mit license",
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "All-Rights-Reserved": "all rights reserved",
    }
    results = licence_notices(spark, corpus_dir).collect()
    assert len(results) == len(corpus_rows) and any(row.licences for row in results)
    for row in results:
        text = corpus_rows[row.doc_id]["text"].lower()
        expected = {
            licence for licence, phrase in licence_phrases.items() if phrase in text
        }
        assert set(row.licences.split(",")) - {""} == expected
