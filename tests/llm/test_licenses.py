import math
import random
import re

import pytest

from maltlake.llm.license_templates import LICENSE_NAMES, TEMPLATES, LicenseTemplate
from maltlake.llm.licenses import (
    WORD_PATTERN,
    format_labels,
    compute_license_idf,
    scan_licenses,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lowercase_ascii,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, table

NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}

# Synthetic license template for testing.
BREW_TEMPLATE = LicenseTemplate(
    "brew",
    "brew",
    "You may [copy this recipe] and share it with any of your friends [without a fee]",
)


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(1)
    fragments = [
        "MIT",
        "mit",
        "License",
        "licenses",
        "Apache",
        "general",
        "PUBLIC",
        "general public",
        "MİT",
        "é",
        "2",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "filler " * 100_000 + "MIT-License",
        "mit license " * 2000,
    ]
    for _ in range(1500):
        texts.append(
            "".join(
                rng.choice(fragments) + rng.choice(["", *"  \n_.\xa0"])
                for _ in range(12)
            )
        )
    scanned = collect_by_doc_id(scan_licenses(documents(spark, texts), LICENSE_NAMES))
    for doc_id, text in enumerate(texts):
        words = tuple(re.findall(WORD_PATTERN, lowercase_ascii(text)))
        expected = [
            (start, NAMES[name])
            for start in range(len(words))
            for name in NAMES
            if words[start : start + len(name)] == name
        ]
        assert scanned[doc_id]["n_words"] == len(words)
        assert [
            (match["first_word"], match["label"])
            for match in scanned[doc_id]["licenses"]
        ] == expected


def test_match_requires_key_phrases_but_tolerates_other_edits(spark):
    texts = [
        "Hello. You may copy this recipe and share it with any of your friends without a fee.",
        "You may copy this recipe, and then share it with all of your good friends, without a fee.",
        "You may copy that recipe and share it with any of your friends without a fee.",
        "You may copy this recipe and share it with any of your friends for a fee.",
        "Never copy this recipe; one two three four five six seven eight without a fee.",
        "You may copy this recipe and share it with any of your friends. One two three four without a fee.",
    ]
    matches = {
        doc_id: row["licenses"]
        for doc_id, row in collect_by_doc_id(
            scan_licenses(documents(spark, texts), [BREW_TEMPLATE])
        ).items()
    }
    assert matches.pop(0) == [
        {
            "template": "brew",
            "label": "brew",
            "first_word": 1,
            "last_word": 16,
            "score": 1.0,
        }
    ]
    [fuzzy_match] = matches.pop(1)
    assert 0.9 < fuzzy_match["score"] < 1
    assert list(matches.values()) == [[]] * 4


def test_each_default_template_matches_its_own_text(spark):
    scanned = collect_by_doc_id(
        scan_licenses(documents(spark, [template.text for template in TEMPLATES]))
    )
    for doc_id, template in enumerate(TEMPLATES):
        scores = {
            match["template"]: match["score"] for match in scanned[doc_id]["licenses"]
        }
        assert scores[template.name] == template.confidence


def test_idf_uses_document_frequency_not_term_frequency(spark):
    idf = compute_license_idf(
        documents(spark, ["license license", "MIT license", None]), LICENSE_NAMES
    )
    assert [idf["license"], idf["mit"], idf["apache"]] == pytest.approx(
        [1 + math.log(4 / n) for n in (3, 2, 1)]
    )


def test_scan_preserves_columns_and_avoids_python_udfs_and_shuffles(spark, capsys):
    rows = [(1, "Apache License. MIT license, MIT License", None)] * 2 + [
        (None, None, None)
    ]
    scanned = scan_licenses(
        with_conflicting_columns(
            table(spark, DOCUMENT_SCHEMA, rows), "words", "votes", "licenses"
        )
    )
    assert to_multiset(scanned, "words", format_labels(scanned["licenses"])) == {
        ("clash", "apache,mit"): 2,
        ("clash", ""): 1,
    }
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned, capsys))


def test_rejects_template_without_valid_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            documents(spark, []),
            [LicenseTemplate("bare", "bare", "no [brackets] to speak of")],
        )
