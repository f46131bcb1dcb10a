"""Toxicity severity grading with cumulative-link ordinal regression on sparse text features.

Grade 0 is clean, and higher grades are more severe. A text's terms are its lowercased words and their stems; the
model's features (cues) are the terms that are several times as frequent in toxic examples. The model is trained on a
bounded sample of the labelled documents and then scores whole texts in one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.columns import as_column
from maltlake.llm.arrays import (
    offsets_to_segment_ids,
    pack_lists,
    rebatch_rows,
    rebatch_texts,
    unpack_lists,
)
from maltlake.llm.columns import text_or_empty
from maltlake.llm.minhash import MinHash
from maltlake.llm.ordinal import OrdinalModel, CooMatrix, fit_ordinal
from maltlake.llm.words import TokenizedTexts, split_words
from maltlake.operators.ranking import first_per_group
from maltlake.storage.scratch import temporary_tables

_STEM_LENGTH = 5

# In texts much longer than this, terms are weighted by density, since any word can appear in a long enough text.
_TYPICAL_WORD_COUNT = 300


class SeverityModel(NamedTuple):
    """An ordinal regression model and its feature vocabulary, ``cues``."""

    cues: pa.Array
    ordinal: OrdinalModel


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: Column | str,
    escalate_at: Sequence[int] = (),
    max_examples: int = 50_000,
    min_lift: float = 4.0,
    ridge: float = 0.03,
) -> SeverityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``), using the integer ``grade`` in ``labels`` as the target.

    At most ``max_examples`` labelled ids are sampled by hash, which also bounds the model size. A feature term must be
    at least ``min_lift`` times as frequent in toxic examples as in clean ones. Exact duplicates and most near
    duplicates are removed, since all their words would otherwise be selected as features. Conflicting labels resolve
    to the highest grade, and null ids and grades are dropped. Without toxic examples the model always predicts clean.

    ``escalate_at`` derives grades from binary labels: it lists thresholds on the number of distinct feature terms,
    and a toxic example gains one grade for each threshold it reaches.
    """
    valid_labels = labels.select(
        "doc_id", as_column(grade).cast("int").alias("grade")
    ).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sample = F.broadcast(
        max_grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select(_sanitize_text("text").alias("text"), "grade")
    )
    keyed = texts.withColumn("key", _minhash_key("text"))
    with temporary_tables(docs.sparkSession) as store:
        examples = store(first_per_group(keyed, ["key"], [F.desc("grade"), "text"]))
        vocabulary = _select_feature_terms(examples, min_lift)
        features, grades = _collect_features(examples, vocabulary)
    increments = np.searchsorted(
        sorted(escalate_at),
        np.bincount(features.rows, minlength=len(grades)),
        side="right",
    )
    return SeverityModel(
        vocabulary, fit_ordinal(features, grades + (grades > 0) * increments, ridge)
    )


def severity_of(text: Column | str, model: SeverityModel) -> Column:
    """Predict a text's expected ``severity``, median ``grade`` and ``p_toxic``, the probability of a grade above 0.

    Null and empty texts are scored like any text without feature terms.
    """

    @F.arrow_udf("severity double, grade int, p_toxic double")
    def predict_severity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grades = model.ordinal.grades.astype(np.int32)
        for texts in rebatch_texts(batches):
            probabilities = model.ordinal.probabilities(
                _extract_features(texts, model.cues)
            ).astype(float)
            median = grades[(probabilities.cumsum(axis=1) < 0.5).sum(axis=1)]
            fields = [probabilities @ grades, median, probabilities @ (grades > 0)]
            yield pa.StructArray.from_arrays(fields, ["severity", "grade", "p_toxic"])

    return predict_severity(_sanitize_text(text))


def with_severity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the ``severity_of`` fields and a ``toxic`` flag that is true when ``p_toxic`` exceeds ``threshold``.

    Existing columns with these names are overwritten.
    """
    prediction = severity_of("text", model)
    fields = {name: prediction[name] for name in ("severity", "grade", "p_toxic")}
    return docs.withColumns({**fields, "toxic": prediction["p_toxic"] > threshold})


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``with_severity`` would flag as toxic, without adding columns."""
    return docs.filter(severity_of("text", model)["p_toxic"] <= threshold)


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(text_or_empty(text))


def _minhash_key(text: str) -> Column:
    """Return a text's minimum shingle hash. Two texts share it with probability equal to their Jaccard similarity."""

    @F.arrow_udf("binary")
    def min_shingle_hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            yield pa.array(
                [shingles[:1].tobytes() for shingles in MinHash().shingle_sets(texts)],
                pa.binary(),
            )

    return min_shingle_hash(text)


def _extract_terms(texts: pa.Array) -> TokenizedTexts:
    """Extract two terms per word: the word itself and its prefix stem followed by ``*``."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    stems = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LENGTH).dictionary_encode()
    stem_terms = pc.utf8_replace_slice(
        stems.dictionary, _STEM_LENGTH, _STEM_LENGTH, "*"
    )
    codes = np.column_stack(
        [words.codes, len(words.distinct) + stems.indices.to_numpy()[words.codes]]
    )
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, stem_terms]), codes.ravel(), 2 * words.offsets
    )


def _extract_features(texts: pa.Array, vocabulary: pa.Array) -> CooMatrix:
    terms = _extract_terms(texts)
    width = max(len(vocabulary), 1)
    term_ids = terms.positions_in(vocabulary)
    flat_indices, term_counts = np.unique(
        offsets_to_segment_ids(terms.offsets)[term_ids >= 0] * width
        + term_ids[term_ids >= 0],
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, width)
    length_norm = 1 + np.diff(terms.offsets) / (2 * _TYPICAL_WORD_COUNT)
    return CooMatrix(
        rows,
        columns,
        np.sqrt(term_counts / length_norm[rows]),
        (len(texts), len(vocabulary)),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_rows(batches):
        terms = _extract_terms(batch["text"])
        width = len(terms.distinct)
        flat_indices, _ = np.unique(
            offsets_to_segment_ids(terms.offsets) * width + terms.codes,
            return_counts=True,
        )
        example_ids, term_ids = np.divmod(flat_indices, width)
        is_toxic = (batch["grade"].to_numpy() > 0)[example_ids]
        toxic, clean = (
            np.bincount(term_ids[mask], minlength=width)
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"term": terms.distinct, "toxic": toxic, "clean": clean})


def _select_feature_terms(examples: DataFrame, min_lift: float) -> pa.Array:
    """Select the terms that reach ``min_lift`` and are significant: their likelihood ratio exceeds the sample size."""
    num_toxic, num_clean = examples.agg(
        F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") <= 0)
    ).first()
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, toxic long, clean long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        num_toxic - toxic, num_clean - clean
    )
    log_likelihood_ratio = split_log_likelihood - _log_likelihood(
        F.lit(num_toxic), F.lit(num_clean)
    )
    is_significant = log_likelihood_ratio > math.log(max(1, num_toxic + num_clean))
    feature_terms = term_counts.filter(
        (toxic * num_clean >= min_lift * clean * num_toxic) & is_significant
    )
    return feature_terms.select("term").toArrow()["term"].combine_chunks().sort()


def _log_likelihood(count_a: Column, count_b: Column) -> Column:
    """Compute the log-likelihood of two class counts under their observed proportions."""
    return sum(
        F.when(n > 0, n * F.log(n / (count_a + count_b))).otherwise(0.0)
        for n in (count_a, count_b)
    )


def _collect_features(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[CooMatrix, np.ndarray]:
    """Collect the sample's features and grades to the driver, in an order independent of partitioning."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            features = _extract_features(batch["text"], vocabulary)
            offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
            lists = {
                "columns": pack_lists(features.columns, offsets),
                "values": pack_lists(features.values, offsets),
            }
            yield pa.record_batch(
                {"key": batch["key"], "grade": batch["grade"], **lists}
            )

    schema = "key binary, grade int, columns array<long>, values array<double>"
    table = examples.mapInArrow(featurize, schema).toArrow().sort_by("key")
    (columns, offsets), (values, _) = unpack_lists(table["columns"]), unpack_lists(
        table["values"]
    )
    return (
        CooMatrix(
            offsets_to_segment_ids(offsets),
            columns,
            values,
            (len(table), len(vocabulary)),
        ),
        table["grade"].to_numpy(),
    )
