"""The license notices in these tests are test data and do not license anything."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from starsift.llm.license_templates import build_default_templates
from starsift.llm.licenses import TemplateIndex, scan_licenses
from tests.compare import assert_same_rows
from tests.llm import naive
from tests.llm.samples import documents, make_document_rows, prose, replace_random_words


def dice(a, b):
    left, right = (Counter(pairwise(words)) for words in (a, b))
    return 2 * (left & right).total() / (left.total() + right.total())


def test_distinguishes_each_template_from_similar_templates():
    templates = build_default_templates()
    actual = TemplateIndex(templates, 80).notices(
        [f"{prose(0, 9)} {text}\n{prose(1, 9)}" for _, text in templates]
    )
    assert [[notice[2:] for notice in notices] for notices in actual] == [
        [(name, 1.0)] for name, _ in templates
    ]


def detect_license_names(texts):
    return [
        [notice[2] for notice in notices]
        for notices in TemplateIndex(build_default_templates(), 80).notices(texts)
    ]


def test_distinguishes_bsd_variants_by_clauses():
    text = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: * Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. * Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. {} This software is provided by Made-Up Ltd "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall Made-Up Ltd be liable for any direct, indirect, incidental,
    special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any theory of
    liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way
    out of the use of this software, even if advised of the possibility of such damage."""
    endorsement = """* Neither the name of Made-Up Ltd nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
    advertising = """* All advertising materials mentioning features or use of this software must display the
    following acknowledgement: This product includes software developed by Made-Up Ltd."""
    texts = [
        text.format(clauses) for clauses in ("", endorsement, advertising + endorsement)
    ]
    assert detect_license_names(texts) == [
        ["BSD-2-Clause"],
        ["BSD-3-Clause"],
        ["BSD-4-Clause"],
    ]


@pytest.mark.parametrize("name", ["MIT", "ISC", "Unlicense"])
def test_license_prefix_with_modified_terms_is_flagged_as_license_like(name):
    full_text = max(
        (text for key, text in build_default_templates() if key == name), key=len
    )
    restricted_text = f"{' '.join(full_text.split()[:35])} except that nobody may sell, change or pass on any copy."
    assert detect_license_names([full_text, restricted_text]) == [
        [name],
        [f"{name}-like"],
    ]


@pytest.mark.parametrize("percent", [60, 80])
def test_length_filter_has_no_false_negatives(percent):
    rng = random.Random(0)
    templates = [
        (str(i), " ".join(f"t{i}w{n}" for n in range(4 + 7 * i))) for i in range(4)
    ]
    index = TemplateIndex(templates, percent)
    for seed in range(80):
        name, template = rng.choice(templates)
        text = f"{prose(seed, seed % 5)} {replace_random_words(template, rng.randrange(4), seed)} {prose(-seed, seed % 3)}"
        words = naive.normalize_text(text).split()
        best_score = max(
            dice(words[start:end], template.split())
            for start, end in combinations(range(len(words) + 1), 2)
        )
        assert [notice[2:] for notice in index.notices([text])[0]] == [
            (name, best_score)
        ] * (best_score >= percent / 100)


def test_scan_returns_notice_spans_for_every_row(spark):
    wrapped_notice = "// LICENSED under the Apache\n// License, version 2.0"
    notice_rows = [
        (20, f"🍪é {wrapped_notice}; all rights reserved."),
        (21, "Released under the Made-Up License."),
        (22, f"{prose(0, 60_000)}\nLicensed under CC BY-NC 4.0."),
        (23, "all rights"),
        (24, "reserved"),
    ]
    rows = [*make_document_rows([prose(1, 50)]), *notice_rows]
    end = len(notice_rows[2][1]) - 1
    expected = {
        20: [(6, 55, "Apache-2.0", 1.0), (57, 76, "All-Rights-Reserved", 1.0)],
        22: [(end - 27, end, "CC-BY-NC-4.0", 1.0)],
    }
    actual = [
        (row.doc_id, list(map(tuple, row.notices)))
        for row in scan_licenses(documents(spark, rows)).collect()
    ]
    assert_same_rows(actual, [(doc_id, expected.get(doc_id, [])) for doc_id, _ in rows])


def test_empty_input_and_no_usable_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    for templates in ([], [("a", None), ("b", "one")]):
        assert TemplateIndex(templates, 80).notices(["one two", ""]) == [[], []]
