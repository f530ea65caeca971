import random
import re
import textwrap
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pytest

from tallymark.llm import jobs
from tallymark.llm.license_templates import (
    LicenseTemplate,
    read_templates,
    build_standard_templates,
)
from tallymark.llm.licenses import LicenseMatcher, normalize_words, scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import has_same_rows, read_table_rows


@pytest.fixture(scope="module")
def matcher() -> LicenseMatcher:
    return LicenseMatcher(build_standard_templates(), 0.8)


def test_detects_every_template_when_rewrapped_in_other_text(matcher):
    rng = random.Random(0)
    for template in build_standard_templates():
        comment = textwrap.indent(textwrap.fill(template.text.upper(), 44), " * ")
        [match] = matcher.find(f"{prose(rng, 50)}\n{comment}\n{prose(rng, 50)}")
        assert (match.license, match.dice) == (template.license, 1)


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("Released under the ＭＩＴ licence.", ["MIT"]),
        ("This project is distributed under the Apache License v2.0.", ["Apache-2.0"]),
        ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
        ("© 2020 Someone. All rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
        ("This work is licensed under the Unheard License.", []),
        ("They reserved all the rights of way under the license of the mill.", []),
    ],
)
def test_detects_only_known_license_notices(matcher, text, licenses):
    assert [match.license for match in matcher.find(text)] == licenses


# The names and attributions are fictional.
@pytest.mark.parametrize(
    ("before", "notice", "after", "name"),
    [
        (
            "Copyright 2020 Acme Inc, ",
            "all rights reserved.",
            "",
            "LicenseRef-All-Rights-Reserved",
        ),
        (
            "Photo by Jane Doe, ",
            "licensed under CC BY-SA 4.0",
            ", via a blog.",
            "CC-BY-SA-4.0",
        ),
        (
            "Our ﬁne café app（",
            "released under the\nＭＩＴ licence",
            "）runs anywhere",
            "MIT",
        ),
    ],
)
def test_detects_notices_mid_sentence(matcher, before, notice, after, name):
    assert matcher.find(before + notice + after) == [
        (name, 1, len(before), len(before + notice))
    ]


def test_detects_two_notices_in_one_sentence(matcher):
    text = "Code is licensed under the ISC License and art is licensed under CC0 1.0 for now."
    assert [match.license for match in matcher.find(text)] == ["ISC", "CC0-1.0"]


def test_adjacent_word_from_longer_template_does_not_lower_score(matcher):
    text = "So it is.\nReleased under the MIT License."
    assert matcher.find(text) == [("MIT", 1, text.index("Released"), len(text))]


def find_matching_spans(
    words: list[bytes], template_bigrams: Counter, threshold: float
) -> Iterator[tuple]:
    """Yield (-score, start, dice) for every span meeting the threshold, so the best sorts first."""
    template_size = template_bigrams.total()
    for start in range(len(words)):
        span_bigrams, overlap = Counter(), 0
        for span_size, bigram in enumerate(pairwise(words[start:]), 1):
            span_bigrams[bigram] += 1
            overlap += span_bigrams[bigram] <= template_bigrams[bigram]
            if (dice := 2 * overlap / (span_size + template_size)) >= threshold:
                yield -overlap * dice**2, start, dice


def test_length_filter_has_no_false_negatives():
    rng = random.Random(1)
    texts = [prose(rng, n).replace(".", "") for n in (8, 12, 20, 30, 45, 70, 100)]
    matcher = LicenseMatcher(
        [LicenseTemplate(str(n), text) for n, text in enumerate(texts)], 0.7
    )
    bigram_counts = [Counter(pairwise(normalize_words(text))) for text in texts]
    n_found = 0
    for _ in range(400):
        words = apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)).split()
        passage = " ".join(
            words[rng.randrange(len(words) // 2) :] + ["pad"] * rng.randint(0, 25)
        )
        spans = [
            span
            for counts in bigram_counts
            for span in find_matching_spans(normalize_words(passage), counts, 0.7)
        ]
        best_dice = min(spans)[-1] if spans else 0
        assert [match.dice for match in matcher.find(passage)] == [best_dice] * (
            best_dice >= 0.7
        )
        n_found += best_dice >= 0.7
    assert 50 < n_found < 350
    assert len(matcher.candidates(normalize_words(texts[0]))) == 1


def test_scan_handles_edge_cases_ties_and_long_texts(spark):
    long_text = f"{prose(random.Random(2), 50_000)}\nLicensed under the ISC License."
    dual_licensed = (
        "Licensed under the MIT License.\nSPDX-License-Identifier: Apache-2.0"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (None, dual_licensed),
        (None, dual_licensed),
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert has_same_rows(
        result_df.drop("matches"),
        [(n, None, 0.0, []) for n in range(len(EDGE_CASE_TEXTS))]
        + [(20, "ISC", 1.0, ["ISC"])]
        + [(None, "MIT", 1.0, ["Apache-2.0", "MIT"])] * 2,
    )
    [match] = result_df.filter("doc_id = 20").first().matches
    assert long_text[match.start : match.end] == "Licensed under the ISC License."
    assert scan_licenses(documents(spark, [])).collect() == []


def test_scan_uses_custom_templates(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "Use this only inside the house, and never sell it."
    )
    input_df = documents(
        spark, [(1, "Hello.\nUse this only inside the house and never sell it on!")]
    )
    assert (
        scan_licenses(input_df, read_templates(str(tmp_path))).first().license
        == "House-1.0"
    )
    assert scan_licenses(input_df, []).first().license is None


def test_flags_exactly_the_sample_documents_with_a_notice(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    expected = [
        (r["doc_id"], bool(re.search("(?i)licen[sc]e|rights", r["text"]))) for r in rows
    ]
    flagged_df = jobs.document_licenses(spark, sample_dir).selectExpr(
        "doc_id", "license IS NOT NULL"
    )
    assert has_same_rows(flagged_df, expected)
