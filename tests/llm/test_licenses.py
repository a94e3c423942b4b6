from __future__ import annotations

from tests.llm.conftest import ODD, prose
from wifiprint.llm.licenses import LICENSES, find_licenses, license_table


def test_every_licence_is_found_where_it_stands(spark, documents):
    rows, expected = [], {}
    for i, (name, text) in enumerate(LICENSES.items()):
        for place in range(5):
            doc_id = i * 10 + place
            before = prose(doc_id, place * 13)
            rows.append((doc_id, " ".join(before) + "\n# " + text.upper().replace(" ", "\n * ") + " " + " ".join(prose(doc_id + 500, 20 * place))))
            expected[doc_id, name] = len(before)
            if name == "MIT notice":  # it ends in the licence's name
                expected[doc_id, "MIT name"] = len(before) + 3
    found = find_licenses(documents(rows + ODD), license_table(spark)).collect()
    assert {(r.doc_id, r.license): r.first_word for r in found} == expected
    assert all(r.containment == 1 for r in found)


def test_changed_text_is_measured_exactly(spark, documents):
    """Made-up terms of 104 words, so 100 runs of five; each changed word spoils five runs."""
    terms = prose(7, 104)
    rows = []
    for changed in range(7):
        words = list(terms)
        for k in range(changed):
            words[10 + 15 * k] = "changed"
        rows.append((changed, " ".join(prose(changed, 33) + words)))
    found = find_licenses(documents(rows), license_table(spark, {"terms": " ".join(terms)})).collect()
    assert {r.doc_id: round(r.containment, 6) for r in found} == {k: 1 - 0.05 * k for k in range(5)}


def test_notices_of_a_few_words_are_found_whole(spark, documents):
    """Made-up notices of one to four words, at the start, inside and at the end of texts."""
    notices = {"one": "Proprietary", "two": "MIT License", "three": "All rights reserved.", "four": "SPDX-License-Identifier: MIT"}
    rows, expected = [], set()
    for i, (name, text) in enumerate(notices.items()):
        for k, (before, after) in enumerate([(0, 0), (0, 9), (40, 0), (40, 30)]):
            rows.append((i * 10 + k, " ".join([*prose(k, before), text, *prose(k + 9, after)])))
            expected.add((i * 10 + k, name, 1.0, before))
    rows += [(90, "(c) All rights reserved. All rights reserved."), (91, "all rights are reserved"), (92, "the MIT"), (93, "License")]
    found = find_licenses(documents(rows + ODD), license_table(spark, notices)).collect()
    assert {tuple(r) for r in found} == expected | {(90, "three", 1.0, 1)}
    assert len(found) == len(expected) + 1


def test_empty_tables(spark, documents):
    assert find_licenses(documents([]), license_table(spark)).count() == 0
    assert find_licenses(documents(ODD), license_table(spark, {"short": "two words"})).count() == 0
