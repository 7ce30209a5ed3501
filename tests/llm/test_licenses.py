"""License scans: each wording is told from its neighbours, and altered terms are not confirmed."""

import random
import textwrap

import pytest

from remitweave.llm import licenses
from remitweave.llm.jobs import license_notices, read_table
from remitweave.llm.license_texts import (
    CUE_PATTERN,
    GRANTS,
    PROPRIETARY_LICENSE_ID,
    TEMPLATES,
)
from remitweave.llm.licenses import scan_licenses
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_text

# These notices are synthetic or deliberately altered for testing.
CASES = {
    "Released under the MIT Licence.": ["MIT"],
    "LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE V2.0": ["GPL-2.0"],
    "Licensed under the terms of the Apache License, Version 2.0": ["Apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    f"Copyright 2020 Example. All rights reserved.\n{GRANTS['BSD-3-Clause']}": [
        PROPRIETARY_LICENSE_ID,
        "BSD-3-Clause",
    ],
    "Released under the MIT License. Docs are licensed under CC BY 4.0.": [
        "MIT",
        "CC-BY-4.0",
    ],
    textwrap.indent(textwrap.fill(" ".join(GRANTS["MIT"].split())), " * "): ["MIT"],
    "This file is not licensed under the MIT License.": [],
    "Licensed under the Apache License, Version 1.1": [],
    "Licensed under the Frobnitz License.": [],
    GRANTS["ISC"].replace("any purpose", "any noncommercial purpose"): [],
    GRANTS["ISC"].replace("hereby granted", "not granted"): [],
    "She lost her driving licence and asked for permission to leave.": [],
    "No rights reserved.": [],
    "Some rights reserved. That is all.": [],
    "It is no longer licensed under the MIT License.": [],
    "It isn't licensed under the MIT License.": [],
    "It is not and has never been\nreleased under the MIT License.": [],
    "It is not, however, licensed under the MIT License.": [],
    "It was never (to our knowledge) released under the MIT License.": [],
    "It isn't, in fact, licensed under the MIT License.": [],
    "If not, however, it is released under the MIT License.": ["MIT"],
    "It is not, we admit, finished. Released under the MIT License.": ["MIT"],
    "If not stated otherwise, it is released under the MIT License.": ["MIT"],
    "It has no warranty and is licensed under MIT.": ["MIT"],
    "Licensed under the MIT Media Lab agreement.": [],
    "SPDX-License-Identifier: MIT-0": [],
    "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License": [],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "SPDX-License-Identifier: (GPL-2.0-only WITH Some-note OR Zlib) AND ISC": [
        "GPL-2.0",
        "ISC",
    ],
}


def scan(spark, texts):
    return scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [f"{generate_text(1, 99)} {case}\n{generate_text(2, 99)}" for case in CASES]
    return dict(zip(CASES, scan(spark, texts)))


@pytest.mark.parametrize("case", CASES, ids=range(len(CASES)))
def test_classifies_notices_embedded_in_text(scanned, case):
    assert [notice.license for notice in scanned[case].notices] == CASES[case]
    assert scanned[case].license_cue


def test_identifies_every_template_standalone_and_embedded(spark):
    texts = [template_text for _, template_text in TEMPLATES]
    texts += [
        f"{generate_text(n, 80)} {text} {generate_text(-n, 80)}"
        for n, text in enumerate(texts)
    ]
    actual = [
        [(n.license, n.differences) for n in row.notices] for row in scan(spark, texts)
    ]
    assert actual == [[(license_id, [])] for license_id, _ in TEMPLATES] * 2


def test_detects_short_notice_adjacent_to_unknown_or_negated_notice(spark):
    # These notices are synthetic or deliberately altered for testing.
    distractors = [
        "SPDX-License-Identifier: BSL-1.0",
        GRANTS["GPL-2.0"].replace("version 2", "version 1"),
        "This file is not licensed under the MIT License.",
    ]
    notices = {
        "Copyright 2020 Example. All rights reserved.": PROPRIETARY_LICENSE_ID,
        "Released under the MIT License.": "MIT",
    }
    cases = {
        "\n".join(lines): [license_id]
        for notice, license_id in notices.items()
        for distractor in distractors
        for lines in [(distractor, notice), (notice, distractor)]
    }
    assert {
        row.text: [n.license for n in row.notices] for row in scan(spark, cases)
    } == cases


def test_scan_matches_brute_force_template_search():
    rng = random.Random(3)
    scanner = licenses._Scanner(TEMPLATES, CUE_PATTERN)
    lines = [
        text
        for text in (*CASES, *(template_text for _, template_text in TEMPLATES))
        if len(text) < 90
    ]
    for seed in range(25):
        text = f".\n{generate_text(seed, 14)}.\n".join(rng.sample(lines, 2))
        words, _ = licenses._words(text, 0, len(text))
        candidates = (
            licenses._confirm_notice(
                template, 0, words, start, start + len(template.words) + 3
            )
            for template in scanner._templates
            for start in range(len(words))
        )
        selected = []
        for notice in sorted(
            filter(None, candidates), key=licenses._score_notice, reverse=True
        ):
            if all(
                notice.end <= other.start or other.end <= notice.start
                for other in selected
            ):
                selected.append(notice)
        expected = [
            notice.license
            for notice in sorted(selected, key=lambda notice: notice.start)
        ]
        assert [notice.license for notice in scanner.scan(text)] == expected, text


def test_first_notice_determines_license_when_lengths_tie(spark):
    notices = ["Released under the ISC License.", "Released under the MIT License."]
    rows = scan(spark, [" ".join(notices), " ".join(notices[::-1])])
    assert [row.license for row in rows] == ["ISC", "MIT"]


def test_notice_reports_offsets_and_template_differences(spark):
    notice_text = (
        GRANTS["ISC"].replace("this software", "the program").replace("hereby ", "")
    )
    (row,) = scan(spark, [f"Préface 𝔘\n{notice_text}"])
    (notice,) = row.notices
    assert row.text[notice.start : notice.end] == notice_text.rstrip(".")
    assert notice.differences == ["this software -> the program", "hereby ->"]
    assert 0.9 < notice.similarity < 1 and notice.saved_bytes > 50


def test_handles_edge_case_rows_and_long_text_with_many_notices(spark):
    long_text = (
        f"{generate_text(3, 30_000)} "
        + f"All rights reserved. {generate_text(4, 17)} " * 200
        + GRANTS["MIT"]
    )
    docs = documents(spark, [*edge_case_rows(), (1, long_text)]).selectExpr(
        "*", "'clash' AS license"
    )
    result = scan_licenses(docs).selectExpr("doc_id", "license", "size(notices)")
    assert to_multiset(result) == to_multiset(
        [(1, "MIT", 201), *((doc_id, None, 0) for doc_id, _ in edge_case_rows())]
    )


def test_job_detects_exactly_the_license_notices_in_corpus(spark, medium_tables):
    license_by_phrase = {
        "under the gnu general public license, version 3": "GPL-3.0",
        "all rights reserved": PROPRIETARY_LICENSE_ID,
        "under cc by-nc 4.0": "CC-BY-NC-4.0",
        "under the mit license": "MIT",
        "under the apache license, version 2.0": "Apache-2.0",
    }
    expected = set()
    for doc in read_table(spark, medium_tables).collect():
        text = doc.text.lower().translate(dict.fromkeys(map(ord, "!#$%&*")))
        license_ids = [
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in text
        ]
        expected.update(
            (doc.doc_id, license_id) for license_id in license_ids or [None]
        )
    assert (
        set(
            to_multiset(
                license_notices(spark, medium_tables).select("doc_id", "license")
            )
        )
        == expected
    )
