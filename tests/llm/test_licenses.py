import re

from fleetwake.llm.licenses import LicenseRule, scan_licenses, load_default_rules
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software": [
        "mit"
    ],
    'Licensed under the Apache License, Version 2.0 (the "License")': ["apache-2.0"],
    "under the terms of the GNU Lesser General Public License, version 2.1": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the "
    "License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "GPLv3 or later, with parts under the BSD 3-Clause terms": [
        "bsd-3-clause",
        "gpl-3.0-or-later",
    ],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    "Photo used under CC BY": ["cc-by"],
    "Photo used under CC BY-SA": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": [
        "cc-by-nc-nd-4.0"
    ],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Creative Commons Namensnennung - Weitergabe unter gleichen Bedingungen": [
        "cc-by-sa"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "mpl-2.0"
    ],
    "SIL Open Font License, Version 1.1": ["ofl-1.1"],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "This is not licensed under the MIT License.": [],
    "It is compatible with the GPLv2.": [],
    "The poet took artistic license; send me a cc by Friday.": [],
    "a permit license": [],
}


def test_assigns_most_specific_license_label(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert (
        dict(
            zip(
                NOTICES,
                (
                    labels
                    for _, labels in collect_sorted_rows(
                        scanned_df.select("doc_id", "labels")
                    )
                ),
            )
        )
        == NOTICES
    )


def test_keyword_prefilter_drops_no_matches(spark):
    rules = load_default_rules()
    stripped_patterns = (re.sub(r"\(\?:|[()?|]", " ", rule.pattern) for rule in rules)
    texts = [
        " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
        for text in (*NOTICES, *stripped_patterns)
    ]
    patterns = [re.compile(f" (?:{rule.pattern}) ") for rule in rules]
    expected = [
        [n for n, pattern in enumerate(patterns) if pattern.search(f" {text} ")]
        for text in texts
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))).select(
            "doc_id", "detections.rule"
        )
    )
    assert [sorted(set(rule_ids)) for _, rule_ids in actual] == expected
    assert len(rules) > 250 and len(set().union(*expected)) > 150


def test_overlaps_are_resolved_by_priority_then_length_then_order(spark):
    specs = [
        ("inner", 50, "b c"),
        ("outer", 50, "a b c"),
        ("twin", 50, "a b c"),
        ("beside", 50, "c d"),
    ]
    specs += [("weak", 40, "d e f"), ("strong", 90, "f"), ("free", 10, "g")]
    rules = [
        LicenseRule(label, priority, (pattern[0],), pattern)
        for label, priority, pattern in specs
    ]
    row = scan_licenses(documents(spark, [(1, "x, A-b c d e f g")]), rules).first()
    assert (row.labels, row.score) == (["beside", "free", "outer", "strong"], 0.9)
    assert [
        (detection.label, detection.start, detection.end)
        for detection in row.detections
        if detection.suppressed
    ] == [
        ("twin", 1, 4),
        ("inner", 2, 4),
        ("weak", 4, 7),
    ]


def test_handles_edge_case_rows_and_match_at_end_of_long_text(spark):
    rows = [
        (None, None),
        (1, "..."),
        (1, "..."),
        (2, generate_text(1, 300_000) + " WTFPL"),
        (3, "MIT license " * 20_000),
    ]
    scanned_df = scan_licenses(documents(spark, rows, True)).selectExpr(
        "doc_id", "n_words", "size(detections)", "labels"
    )
    expected = [
        (None, 0, 0, []),
        *[(1, 0, 0, [])] * 2,
        (2, 300_001, 1, ["wtfpl"]),
        (3, 40_000, 39_999, ["mit"]),
    ]
    assert collect_sorted_rows(scanned_df) == expected
