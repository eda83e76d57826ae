from dataclasses import replace

import numpy as np
import pytest

from nearmark.llm import jobs
from nearmark.llm.licence_classifier import (
    CLASSES,
    ngram_keys,
    get_templates,
    word_keys,
)
from nearmark.llm.licence_texts import LICENCE_NAME_WORDS, NOTICES
from nearmark.llm.licences import scan_licences, train_classifier
from tests.llm.making import collect_by_doc_id, documents, prose

LICENCE_BY_LINE = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "CC BY-NC 4.0": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}
# Notices that are not in the classifier's training data.
UNSEEN_NOTICES = {
    "# Everything in this folder falls under the\n# GNU Lesser General Public License.": "LGPL",
    "Use of this source code is governed by a BSD-style license that can be found in the root folder.": "BSD",
    "Photo by a reader (cc by-sa 4.0)": "CC-BY-SA",
    "Figure 2 is reused under CC BY 4.0 from the earlier study.": "CC-BY",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "We chose the GNU Affero General Public License for the server.": "AGPL",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL",
    "SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "Licensed under the GPLv2.": "GPL",
    "The plugin is AGPL v3+, so publish your changes.": "AGPL",
    "Name: widget\nLicense: MIT": "MIT",
    "Licensed under CC BY-NC 2.0.": "CC-BY-NC",
    "Licensed under CC BY-SA 2.0.": "CC-BY-SA",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Shared under a Creative Commons Attribution 2.5 Generic licence": "CC-BY",
    "SPDX-License-Identifier: EPL-2.0-or-later": "unknown",
    "Er fährt mit dem Rad und hat keine License.": "unknown",
    "The apache helicopter needs a licensed pilot.": "unknown",
    "Tables are reserved for all guests with the rights to dine.": "unknown",
    "Licensed under the Frobnicator License, version 2.": "unknown",
}
# Synthetic paragraphs that mention several licences, or one whose name largely overlaps another's.
FAMILIES_BY_NOTICE = {
    "Licensed under the MIT License or the Apache License, Version 2.0.": [
        "Apache",
        "MIT",
    ],
    "All rights reserved. Released under the MIT License.": ["MIT", "proprietary"],
    "MIT License\nApache License\nBSD 3-Clause License\nMozilla Public License": [
        "Apache",
        "BSD",
        "MIT",
        "MPL",
    ],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "Use the GNU General Public License or the GNU Lesser General Public License.": [
        "GPL",
        "LGPL",
    ],
    "Text under CC BY-SA 4.0, pictures under CC BY-NC 4.0, code under the GNU GPL.": [
        "CC-BY-NC",
        "CC-BY-SA",
        "GPL",
    ],
    f"All rights reserved. {NOTICES['BSD'][0]}": ["BSD", "proprietary"],
    f"{NOTICES['GPL'][0]}. Some parts are under the MIT License.": ["GPL", "MIT"],
    "Released under the GNU Lesser General Public License, version 2.1.": ["LGPL"],
    "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC"],
    "SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL"],
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(
        documents(
            spark,
            {
                doc_id: prose(doc_id, 30, ["the ", "of ", "and ", "ko", "mi"])
                for doc_id in range(200)
            },
        )
    )


def test_job_detects_licences_without_udfs_or_shuffles(
    spark, corpus, corpus_texts, capsys
):
    scanned_df = jobs.licence_scan(spark, corpus)
    expected = {
        doc_id: sorted(
            family for line, family in LICENCE_BY_LINE.items() if line in text
        )
        for doc_id, text in corpus_texts.items()
    }
    assert collect_by_doc_id(scanned_df, "families") == expected and any(
        expected.values()
    )
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "RDD", "Exchange")
    )


def test_classifies_unseen_notices_without_false_positives(spark, classifier):
    actual = collect_by_doc_id(
        scan_licences(documents(spark, enumerate(UNSEEN_NOTICES)), classifier),
        "licence",
    )
    assert {
        text: actual[doc_id] for doc_id, text in enumerate(UNSEEN_NOTICES)
    } == UNSEEN_NOTICES


def test_detects_all_licences_in_paragraph(spark, classifier):
    actual = collect_by_doc_id(
        scan_licences(documents(spark, enumerate(FAMILIES_BY_NOTICE)), classifier),
        "families",
    )
    assert {
        text: actual[doc_id] for doc_id, text in enumerate(FAMILIES_BY_NOTICE)
    } == FAMILIES_BY_NOTICE


def test_templates_match_only_their_own_family(spark, classifier):
    expected = {text: [family] for family in CLASSES for text in get_templates(family)}
    actual = collect_by_doc_id(
        scan_licences(documents(spark, enumerate(expected)), classifier), "families"
    )
    assert {text: actual[doc_id] for doc_id, text in enumerate(expected)} == expected


def test_probabilities_and_template_shares_match_reference(spark, classifier):
    findings = collect_by_doc_id(
        scan_licences(documents(spark, enumerate(FAMILIES_BY_NOTICE)), classifier),
        "findings",
    )
    for doc_id, text in enumerate(FAMILIES_BY_NOTICE):
        ngrams, name_keys = set(ngram_keys(text)), set(word_keys(LICENCE_NAME_WORDS))
        logits = np.sum(
            [
                classifier.bias,
                *(
                    classifier.weights[ngram]
                    for ngram in ngrams & set(classifier.weights)
                ),
            ],
            0,
        )
        for finding in findings[doc_id]:
            template_ngrams = [
                set(ngram_keys(template)) for template in get_templates(finding.family)
            ]
            shares = [
                len(keys & ngrams) / len(keys)
                for keys in template_ngrams
                if keys & name_keys <= ngrams
            ]
            odds = np.exp(logits[CLASSES.index(finding.family)] - logits[0])
            assert (finding.probability, finding.template_share) == pytest.approx(
                (odds / (1 + odds), max(shares))
            )


def test_probability_ties_resolve_to_first_finding(spark, classifier):
    tied_classifier = replace(
        classifier,
        weights=dict.fromkeys(classifier.weights, [0.0] + [100.0] * (len(CLASSES) - 1)),
    )
    texts = {
        1: "MIT License\n\nAll rights reserved",
        2: "All rights reserved\n\nMIT License",
    }
    assert collect_by_doc_id(
        scan_licences(documents(spark, texts), tied_classifier), "licence"
    ) == {1: "MIT", 2: "proprietary"}


def test_prediction_requires_template_match(spark, classifier):
    partial_name_df = documents(spark, {1: "GNU Affero General"})
    assert collect_by_doc_id(
        scan_licences(partial_name_df, classifier, least_share=0), "licence"
    ) == {1: "AGPL"}
    assert collect_by_doc_id(scan_licences(partial_name_df, classifier), "licence") == {
        1: "unknown"
    }


def test_edge_case_rows_and_empty_input(spark, classifier):
    multi_licence_text = "Released under the MIT License.\nAll rights reserved.\nReleased under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n?"),
        (4, f"{prose(1, 100_000)} under the MIT License"),
        (None, multi_licence_text),
        (None, multi_licence_text),
    ]
    actual = scan_licences(documents(spark, rows), classifier).collect()
    assert [row.families for row in actual] == [
        [],
        [],
        [],
        ["MIT"],
        ["MIT", "proprietary"],
        ["MIT", "proprietary"],
    ]
    assert [finding.paragraph_no for finding in actual[-1].findings] == [
        0,
        1,
        2,
    ] and actual[0].licence == "unknown"
    assert (
        scan_licences(
            documents(spark, []), train_classifier(documents(spark, []))
        ).collect()
        == []
    )
