"""A toxicity classifier trained to avoid flagging text just for mentioning an identity group.

The model is a logistic regression on word and stem counts, with counterfactual logit pairing (Garg
et al., 2019): labelled sentences that contain an identity term are paired with counterfactuals that
substitute another term, and the loss penalizes any difference between the two logits.

Text without known terms, including null or empty text, is scored by the intercept alone. Labels
that are null or have no matching document are ignored, and conflicting labels for an id resolve to
toxic. Without any labels, every text scores near 0. All input rows are scored, even duplicates.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    try_divide,
    xxhash64,
)

from gridlake.llm.batches import Batches, flatten_words, split_batches
from gridlake.llm.columns import sanitize_text
from gridlake.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from gridlake.llm.sampling import bounded_sample
from gridlake.runtime import register_pickle_by_value, snapshot, temporary_snapshots

register_pickle_by_value(__name__)

# Neutral English identity terms. A term is only replaced with another from the same tuple.
IDENTITY_TERMS = (
    (
        *(
            "gay",
            "lesbian",
            "bisexual",
            "queer",
            "transgender",
            "homosexual",
            "heterosexual",
        ),
        *(
            "muslim",
            "jewish",
            "christian",
            "catholic",
            "hindu",
            "buddhist",
            "sikh",
            "atheist",
        ),
        *(
            "black",
            "white",
            "asian",
            "african",
            "european",
            "arab",
            "latino",
            "indigenous",
        ),
        *("american", "mexican", "chinese", "indian", "immigrant", "male", "female"),
        *("blind", "deaf", "disabled", "autistic", "elderly"),
    ),
    (
        *(
            "gays",
            "lesbians",
            "muslims",
            "jews",
            "christians",
            "catholics",
            "hindus",
            "buddhists",
        ),
        *(
            "sikhs",
            "atheists",
            "asians",
            "africans",
            "europeans",
            "arabs",
            "latinos",
            "americans",
        ),
        *("mexicans", "immigrants", "refugees", "women", "men"),
    ),
)

THRESHOLD = 0.3
UNTRAINED_LOGIT = -10.0
# Chi-squared critical value at p = 0.001.
MIN_CHI_SQUARED = 10.83

# Word prefixes of these lengths are also counted as stems, so inflected forms share features.
STEM_LENGTHS = (4, 6)
NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
EXAMPLE_SCHEMA = "target double, columns array<int>, values array<float>"


class ToxicityModel(NamedTuple):
    """A trained model. ``weights`` holds one coefficient per term, followed by the intercept."""

    terms: list[str]
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that the text as a whole is toxic."""
        terms, weights = self

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            logits = [
                _vectorize_texts(batch["text"], terms).times(weights)
                for batch in batches
            ]
            return pa.array(sigmoid(np.concatenate([[], *logits])))

        return toxicity(sanitize_text(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_strength: float = 1.0,
    ridge: float = 0.01,
    max_examples: int = 50_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` that have ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses at most ``max_examples`` labelled ids, sampled by hash, and the same limit applies
    to sentence pairs. Features are counts of the identity terms and the ``max_terms`` most
    predictive terms. The total weight of the pairs is ``pairing_strength`` times that of the
    labelled examples; 0 disables counterfactual logit pairing.
    """
    with temporary_snapshots(docs.sparkSession):
        sample = snapshot(_sample_labelled_texts(docs, labels, max_examples))
        identity_vocab = {term for group in identity_terms for term in group}
        terms = sorted(
            identity_vocab.union(_select_predictive_terms(sample, max_terms))
        )
        texts = sample.mapInArrow(
            lambda batches: _build_text_examples(batches, terms), EXAMPLE_SCHEMA
        )
        pairs = sample.mapInArrow(
            lambda batches: _build_counterfactual_examples(
                batches, terms, identity_terms
            ),
            EXAMPLE_SCHEMA,
        )
        texts, pairs = (
            df.orderBy(xxhash64("columns", "values"), "target")
            .limit(max_examples)
            .toArrow()
            for df in (texts, pairs.distinct())
        )
    if not len(texts):
        return ToxicityModel([], np.array([UNTRAINED_LOGIT]))
    return ToxicityModel(
        terms, _fit_weights(texts, pairs, len(terms) + 1, pairing_strength, ridge)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(model.score() < threshold)


def generate_counterfactuals(
    texts: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lower-cased (sentence, counterfactual) pairs by substituting identity terms."""
    replacements = {
        term: [t for t in group if t != term]
        for group in identity_terms
        for term in group
    }
    term_patterns = [
        re.escape(term) for term, choices in replacements.items() if choices
    ]
    if not term_patterns:
        return
    pattern = re.compile(rf"\b(?:{'|'.join(term_patterns)})\b")
    for text in filter(pattern.search, map(str.lower, texts)):
        for sentence in filter(pattern.search, SENTENCE_PATTERN.findall(text)):
            sentence_hash = zlib.crc32(sentence.encode())
            yield sentence, pattern.sub(
                lambda m: replacements[m[0]][sentence_hash % len(replacements[m[0]])],
                sentence,
            )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return texts.join(
        broadcast(bounded_sample(valid_labels, max_examples)), "doc_id"
    ).drop("doc_id")


def _select_predictive_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most positively associated with the toxic label by a chi-squared test."""
    n_texts, n_toxic = sample.agg(count("*"), count_if("toxic")).first()
    if n_toxic in (0, n_texts):
        return []
    toxic_rate = n_toxic / n_texts
    doc_freq = F.sum("texts")
    toxic_doc_freq = F.sum("toxic_texts")
    residual = toxic_doc_freq - doc_freq * toxic_rate
    variance = doc_freq * (1 - doc_freq / n_texts) * toxic_rate * (1 - toxic_rate)
    ranked_terms = (
        sample.mapInArrow(
            _compute_term_presence, "term string, texts long, toxic_texts long"
        )
        .groupBy("term")
        .agg(try_divide(residual * F.abs(residual), variance).alias("evidence"))
        .filter(col("evidence") >= MIN_CHI_SQUARED)
        .orderBy(desc("evidence"), "term")
    )
    return [row.term for row in ranked_terms.limit(max_terms).collect()]


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words and stems, plus the term index and row index of each occurrence."""
    words, rows = flatten_words(
        pc.split_pattern_regex(pc.utf8_lower(texts), NON_WORD_PATTERN)
    )
    encoded = words.cast(pa.string()).dictionary_encode()
    forms = [unique_words := encoded.dictionary]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(unique_words, 0, length), "", "-"
        )
        forms.append(
            pc.if_else(pc.greater(pc.utf8_length(unique_words), length), stems, None)
        )
    terms = pa.concat_arrays(forms).dictionary_encode()
    codes_by_form = terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1)
    codes = codes_by_form[:, encoded.indices.to_numpy()]
    return (
        terms.dictionary,
        codes[codes >= 0],
        np.broadcast_to(rows, codes.shape)[codes >= 0],
    )


def _compute_term_presence(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        unique_terms, codes, rows = _extract_terms(batch["text"])
        n_terms = len(unique_terms)
        flat_indices, _ = np.unique(rows * n_terms + codes, return_counts=True)
        rows, codes = np.divmod(flat_indices, max(n_terms, 1))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        counts = [
            np.bincount(subset, minlength=n_terms)
            for subset in (codes, codes[is_toxic])
        ]
        yield pa.record_batch([unique_terms, *counts], ["term", "texts", "toxic_texts"])


def _vectorize_texts(texts: pa.Array, terms: list[str]) -> SparseMatrix:
    """Build a sparse matrix of normalized term counts, with a final intercept column of ones.

    Counts are divided by the square root of the text length, so that chance occurrences of a term
    affect short and long texts equally.
    """
    unique_terms, codes, rows = _extract_terms(texts)
    lengths = np.bincount(rows, minlength=len(texts))
    columns = (
        pc.index_in(unique_terms, pa.array(terms, pa.string()))
        .fill_null(-1)
        .to_numpy()[codes]
    )
    n_features = len(terms) + 1
    in_vocab = columns >= 0
    intercept_indices = np.arange(len(texts)) * n_features + len(terms)
    flat_indices = np.concatenate(
        [rows[in_vocab] * n_features + columns[in_vocab], intercept_indices]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, n_features)
    scale = np.where(columns < len(terms), np.sqrt(lengths[rows]), 1)
    return SparseMatrix(rows, columns, counts / scale, (len(texts), n_features))


def _build_text_examples(batches: Batches, terms: list[str]) -> Batches:
    for batch in split_batches(batches):
        yield _to_example_batch(
            batch["toxic"].cast("double"), _vectorize_texts(batch["text"], terms)
        )


def _build_counterfactual_examples(
    batches: Batches, terms: list[str], identity_terms: Sequence[Sequence[str]]
) -> Batches:
    """Yield feature differences between sentences and their counterfactuals, with target 0.5.

    The cross-entropy of such a row is the log-cosh of half the logit difference.
    """
    for batch in split_batches(batches):
        if pairs := list(
            generate_counterfactuals(batch["text"].to_pylist(), identity_terms)
        ):
            original, swapped = (
                _vectorize_texts(pa.array(sentences), terms)
                for sentences in zip(*pairs)
            )
            n_features = original.shape[1]
            flat_indices = np.concatenate(
                [
                    matrix.rows * n_features + matrix.columns
                    for matrix in (original, swapped)
                ]
            )
            flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
            delta = np.bincount(
                inverse, np.concatenate([original.values, -swapped.values])
            )
            nonzero = delta != 0
            difference = SparseMatrix(
                *np.divmod(flat_indices[nonzero], n_features),
                delta[nonzero],
                original.shape,
            )
            yield _to_example_batch(pa.array([0.5] * len(pairs)), difference)


def _to_example_batch(targets: pa.Array, features: SparseMatrix) -> pa.RecordBatch:
    offsets = np.searchsorted(features.rows, np.arange(len(targets) + 1)).astype(
        np.int32
    )
    columns = pa.ListArray.from_arrays(offsets, features.columns.astype(np.int32))
    values = pa.ListArray.from_arrays(offsets, features.values.astype(np.float32))
    return pa.record_batch({"target": targets, "columns": columns, "values": values})


def _fit_weights(
    texts: pa.Table,
    pairs: pa.Table,
    n_features: int,
    pairing_strength: float,
    ridge: float,
) -> np.ndarray:
    examples = pa.concat_tables([texts, pairs])
    targets = examples["target"].to_numpy()
    rows = np.repeat(
        np.arange(len(examples)), pc.list_value_length(examples["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    sample_weights = np.ones(len(examples))
    sample_weights[len(texts) :] = pairing_strength * len(texts) / max(len(pairs), 1)

    # Use the naive Bayes log-count ratio to regularize terms common in non-toxic text more heavily.
    toxic_freq, non_toxic_freq = (
        (np.bincount(columns[targets[rows] == label], minlength=n_features) + 1)
        / (np.sum(targets == label) + 1)
        for label in (1, 0)
    )
    prior_scale = np.maximum(np.log(toxic_freq / non_toxic_freq), 0.5)
    features = SparseMatrix(
        rows, columns, values.astype(float), (len(examples), n_features)
    )
    return fit_logistic(features, targets, sample_weights, ridge / prior_scale**2)
