"""Licence scans with a positional index of rare words, in built-in functions only.

1. One pass over the corpus gives every word of the templates its inverse document frequency (IDF).
2. Each template is posted under the highest-IDF words of its rarest key phrase, with their offsets.
3. A file's words that are in this index vote for a template and a start. A candidate is a start at which all of the
   template's postings meet. Since key phrases are mandatory, no match is lost by indexing so few words.
4. A candidate is a match if its key phrases stand word for word and enough of the template's IDF is in place.

Steps 3 and 4 work within the row, so texts are never shuffled. The index is bounded by the templates.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.columns import with_columns_evaluated_once
from maltlake.llm.columns import text_or_empty, make_unique_column_name
from maltlake.llm.license_templates import TEMPLATES, LicenseTemplate

# After A to Z are lower-cased, a word is a run of digits, small letters and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSTINGS_PER_TEMPLATE = 2

# Offsets count words from the start of the indexed key phrase, the ``anchor``.
_ENTRIES_SCHEMA = """array<struct<
    name: string, label: string, confidence: double, anchor: array<string>, first: int, last: int,
    phrases: array<struct<offset: int, words: array<string>>>,
    terms: array<struct<offset: int, word: string, share: double>>>>"""
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.6,
    slack: int = 3,
    text: Column | str = "text",
) -> DataFrame:
    """Add each text's ``n_words`` and its ``licenses``: every place where a template matches, in text order.

    A match has the ``template``'s name, its ``label``, the ``first_word`` and ``last_word`` that the template spans
    (from 0) and a ``score`` from 0 to 1. The score is the template's confidence times its coverage, the share of
    its IDF whose words stand within ``slack`` words of their place; that share must reach ``min_coverage``.

    Null and empty texts have no words and no matches. Every row is kept, repeated ones too, and columns with the
    names of the results are replaced.
    """
    entries, postings = _build_index(
        templates, compute_license_idf(docs, templates, text)
    )
    words = make_unique_column_name(docs, "words")
    votes = make_unique_column_name(docs, "votes")
    split = with_columns_evaluated_once(docs, **{words: _tokenize_column(text)})
    voted = with_columns_evaluated_once(
        split, **{votes: _lookup_postings(F.col(words), postings, len(templates))}
    )

    def verify(candidate: Column) -> Column:
        entry = _typed_literal(entries, _ENTRIES_SCHEMA)[
            (candidate % len(templates)).cast("int")
        ]
        return _match_template(
            F.col(words),
            entry,
            F.floor(candidate / len(templates)).cast("int"),
            min_coverage,
            slack,
        )

    matches = F.array_compact(F.transform(_intersect_postings(F.col(votes)), verify))
    return voted.withColumns(
        {"n_words": F.size(words).cast("long"), "licenses": matches}
    ).drop(words, votes)


def compute_license_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate], text: Column | str = "text"
) -> dict[str, float]:
    """The smoothed IDF, over all ``docs``, of every word of the templates."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_string(template.text)}
    )
    present = F.array_distinct(
        F.filter(_tokenize_column(text), lambda word: word.isin(vocabulary))
    )
    # The empty word stands for the document itself, so that one pass also counts the documents.
    counts = dict(
        docs.select(F.explode(F.array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def format_labels(matches: Column) -> Column:
    """The distinct labels of ``matches``, sorted and joined by commas."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def _tokenize_column(text: Column | str) -> Column:
    return F.regexp_extract_all(
        F.translate(text_or_empty(text), ascii_uppercase, ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def _tokenize_string(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _build_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> tuple[list[dict], dict[str, list[dict]]]:
    if not templates:
        raise ValueError("a scan needs a template")
    entries = [_build_index_entry(template, idf) for template in templates]
    postings = defaultdict(list)
    for number, entry in enumerate(entries):
        by_rarity = sorted(
            enumerate(entry["anchor"]), key=lambda placed: -idf[placed[1]]
        )
        for offset, word in by_rarity[:_POSTINGS_PER_TEMPLATE]:
            postings[word].append({"template": number, "offset": offset})
    return entries, postings


def _build_index_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = _tokenize_string(template.text)
    marked = re.finditer(r"\[(.*?)\]", template.text, re.DOTALL)
    phrases = {
        len(_tokenize_string(template.text[: mark.start()])): _tokenize_string(mark[1])
        for mark in marked
    }
    if min(map(len, phrases.values()), default=0) < _POSTINGS_PER_TEMPLATE:
        raise ValueError(
            f"template {template.name} needs key phrases of at least {_POSTINGS_PER_TEMPLATE} words"
        )
    origin = max(
        phrases, key=lambda start: sorted(map(idf.get, phrases[start]), reverse=True)
    )
    anchor = phrases.pop(origin)
    total = sum(map(idf.get, words))
    return {
        "name": template.name,
        "label": template.label,
        "confidence": template.confidence,
        "anchor": anchor,
        "first": -origin,
        "last": len(words) - 1 - origin,
        "phrases": [
            {"offset": start - origin, "words": phrase}
            for start, phrase in phrases.items()
        ],
        "terms": [
            {"offset": at - origin, "word": word, "share": idf[word] / total}
            for at, word in enumerate(words)
        ],
    }


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _lookup_postings(
    words: Column, postings: Mapping[str, list[dict]], templates: int
) -> Column:
    """One sorted number, ``start * templates + template``, for each posting of each indexed word in the text."""
    index = _typed_literal(postings, _POSTINGS_SCHEMA)
    hits = F.array_compact(
        F.transform(words, lambda word, at: F.when(word.isin(list(postings)), at))
    )

    def votes_of(at: Column) -> Column:
        return F.transform(
            index[words[at]],
            lambda posting: (at - posting["offset"]).cast("long") * templates
            + posting["template"],
        )

    return F.sort_array(F.flatten(F.transform(hits, votes_of)))


def _intersect_postings(votes: Column) -> Column:
    """The votes that all postings of a template agree on, for a start inside the text."""
    return F.filter(
        votes,
        lambda vote, at: (vote >= 0)
        & (vote == F.get(votes, at + _POSTINGS_PER_TEMPLATE - 1)),
    )


def _match_template(
    words: Column, entry: Column, start: Column, min_coverage: float, slack: int
) -> Column:
    """The match of a template whose anchor would begin at ``start``, or null."""
    shifts = F.lit(sorted(range(-slack, slack + 1), key=abs))

    def stands_at(phrase: Column, at: Column) -> Column:
        return F.when(
            at >= 0, F.slice(words, at + 1, F.size(phrase)) == phrase
        ).otherwise(False)

    def stands_near(phrase: Column) -> Column:
        return F.exists(
            shifts,
            lambda shift: stands_at(phrase["words"], start + phrase["offset"] + shift),
        )

    def deduct_if_absent(share: Column, term: Column) -> Column:
        near = F.exists(
            shifts,
            lambda shift: F.get(words, start + term["offset"] + shift).eqNullSafe(
                term["word"]
            ),
        )
        return F.when(near, share).otherwise(share - term["share"])

    coverage = F.aggregate(entry["terms"], F.lit(1.0), deduct_if_absent)
    verified = stands_at(entry["anchor"], start) & F.forall(
        entry["phrases"], stands_near
    )
    match = F.struct(
        entry["name"].alias("template"),
        entry["label"].alias("label"),
        F.greatest(start + entry["first"], F.lit(0)).cast("long").alias("first_word"),
        F.least(start + entry["last"], F.size(words) - 1)
        .cast("long")
        .alias("last_word"),
        (coverage * entry["confidence"]).alias("score"),
    )
    return F.when(verified & (coverage >= min_coverage), match)
