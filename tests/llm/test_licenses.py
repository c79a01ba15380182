"""Licence scanning tests. Notices quote public licence texts; copyright holders and surrounding text are synthetic."""

import pytest

from cardsieve.llm.license_rules import RULES, SENTENCE_PATTERNS
from cardsieve.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import get_physical_plan, collect_sorted_tuples

MIT_GRANT = "Permission is hereby granted, free of charge, to any person\n# obtaining a copy, on these terms:\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
BSD = """/* Copyright (c) 2001 Made-up Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must display a note.\n"
ENDORSEMENT_CLAUSE = " * 3. Neither the name of the holder nor others may be used to endorse or promote products.\n"

CASES = [
    (f"# {MIT_GRANT}{MIT_NOTICE}{WARRANTY_DISCLAIMER}", ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "none"),
    (f"{MIT_GRANT}But only on Sundays. {MIT_NOTICE}", [], "none"),
    (BSD, ["All-Rights-Reserved", "BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, ["All-Rights-Reserved", "BSD-3-Clause"], "permissive"),
    (
        BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE,
        ["All-Rights-Reserved", "BSD-4-Clause"],
        "permissive",
    ),
    (
        "home | about\nLicensed under the Apache License, Version 2.0.\nMore text",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licenced under the GNU General Public Licence, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser\n"
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License.",
        ["LGPL-2.1"],
        "copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: AGPL-3.0-only\nint x;", ["AGPL-3.0"], "copyleft"),
    (
        "Released under the MIT License. Licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "This work is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("© 2020 Made-up Holder, all rights reserved", ["All-Rights-Reserved"], "reserved"),
    (
        "This work is not licensed under the MIT License. We talked about the Apache License, Version 2.0.",
        [],
        "none",
    ),
    ("Released under the mittens of a cat.", [], "none"),
    (
        "Filler words here. " * 20_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark) -> dict[int, tuple]:
    docs_df = documents(spark, enumerate(case[0] for case in CASES))
    return collect_by_doc_id(
        scan_licenses(docs_df), "licenses", "terms", "sentence_ids"
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_notices_match_only_when_complete_and_in_order(scanned, case):
    assert scanned[case][:2] == CASES[case][1:]


def test_reports_known_sentences_when_no_rule_matches(scanned):
    assert scanned[2][2] == ["mit_notice", "mit_grant"]


def test_rules_use_only_known_sentences():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= SENTENCE_PATTERNS.keys()


def test_scans_every_row_without_python_udf_or_shuffle(spark, capsys):
    docs_df = documents(spark, [(None, "All rights reserved."), (1, None), (1, None)])
    plan = get_physical_plan(scan_licenses(docs_df), capsys)
    assert "Python" not in plan
    assert plan.count("Exchange") == get_physical_plan(docs_df, capsys).count(
        "Exchange"
    )
    assert collect_sorted_tuples(scan_licenses(docs_df), "doc_id", "terms") == [
        (None, "reserved"),
        (1, "none"),
        (1, "none"),
    ]
    assert scan_licenses(documents(spark, {})).count() == 0
