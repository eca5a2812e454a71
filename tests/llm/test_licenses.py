import random
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from arrears.llm import queries
from arrears.llm.license_signatures import SIGNATURES, Signature
from arrears.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    collect_by_doc_id,
    documents,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

LICENSE_NOTICES = {
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "This is not licensed under the GPL. All rights reserved.": ["all-rights-reserved"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "Dual: Apache License, Version 2.0 or the 3-clause BSD licence": [
        "apache-2",
        "bsd-3-clause",
    ],
    "Er kommt mit dem Zug; the Apache helicopter; permit license": [],
}


def reference_detections(text, signatures):
    normalized_text = " ".join(text.split())
    detections = []
    for signature_idx, signature in enumerate(signatures):
        for match in re.finditer(
            rf"(?<![^ ])(?:{signature.regex})(?![^ ])", normalized_text
        ):
            start = normalized_text.count(" ", 0, match.start())
            detections.append(
                (
                    start,
                    start + len(match[0].split()),
                    signature_idx,
                    signature.priority,
                )
            )

    def suppresses(a, b):
        contains = a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])
        return (
            a[0] < b[1] and b[0] < a[1] and (a[3] > b[3] or a[3] == b[3] and contains)
        )

    return [
        (*detection[:3], any(suppresses(other, detection) for other in detections))
        for detection in sorted(detections)
    ]


def test_notices_get_most_specific_label(spark):
    assert collect_by_doc_id(
        scan_licenses(documents(spark, LICENSE_NOTICES)), "licenses"
    ) == list(LICENSE_NOTICES.values())


def test_suppression_matches_pairwise_reference(spark):
    rng = random.Random(1)
    regexes = ["a", "a b", "a (?:b|c)", "b a c", "(?:a )+b", "c a", "a b c a", "a a"]
    signatures = [
        Signature(f"l{i}", ("a",), regex, rng.choice([50, 60]))
        for i, regex in enumerate(regexes)
    ]
    texts = [" ".join(rng.choices("aabcd", k=150)) for _ in range(12)]
    for text, detections in zip(
        texts,
        collect_by_doc_id(
            scan_licenses(documents(spark, texts), signatures), "detections"
        ),
    ):
        assert [
            (d.start, d.end, d.signature, d.suppressed) for d in detections
        ] == reference_detections(text, signatures)


def test_keyword_prefilter_has_no_false_negatives():
    assert len({signature.regex for signature in SIGNATURES}) == len(SIGNATURES) > 250
    for signature in SIGNATURES:

        @settings(
            max_examples=4,
            phases=[Phase.generate],
            deadline=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(signature.regex, fullmatch=True))
        def assert_contains_keywords(phrase):
            assert set(signature.keywords) <= set(phrase.split(" ")), signature

        assert_contains_keywords()


def test_edge_case_rows_have_no_license_and_plan_has_no_udf_or_shuffle(awkward_docs):
    scanned_df = scan_licenses(add_conflicting_columns(awkward_docs))
    summary_df = scanned_df.selectExpr("doc_id", "size(licenses)", "license_score")
    assert to_multiset(summary_df) == to_multiset(
        [(doc_id, 0, 0) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned_df))
    assert scan_licenses(awkward_docs.limit(0)).count() == 0


def test_query_counts_every_binding_license_phrase(spark, tmp_path):
    negated_notice = "é: not released UNDER the\nMIT_license; cc-by-nc-nd"
    near_misses = "cc by ncé apache license version 20"
    texts = [None, negated_notice, near_misses, "CC BY NC " * 20_000]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.license_report(spark, str(tmp_path))) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 11, 2, 3, 7, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-nd,mit", 0.8),
        (2, 7, 0, None, None, "", "apache", 0.8),
        (3, 60_000, 20_000, 0, 59_997, "cc-by-nc", "cc-by-nc", 0.8),
    ]
