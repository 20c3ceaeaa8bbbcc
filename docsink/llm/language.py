"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier over
hashed character n-grams. A text is classified by the nearest codeword under loss-weighted decoding
(Escalera, Pujol and Radeva, 2010), which weights each bit's loss by its per-language reliability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docsink.llm.characters import (
    CHARS_PER_BATCH,
    Characters,
    extend_hash,
    lowercase_code_point,
    is_mark,
    predict_in_batches,
    batch_texts,
    top_bits,
)
from docsink.llm.samples import fetch_examples, labelled_sample
from docsink.llm.text import with_fields

UNDETERMINED = "und"

_ORDERS = (2, 3, 4)
_FEATURE_BITS = 17
_MAX_EXHAUSTIVE_LANGUAGES = 5
# Train on snippets so that the classifiers also perform well on short texts.
_SNIPPET_CHARS = 160
_SNIPPETS_PER_STEP = 128
_MIN_STEPS = 150
_STEP_SIZE = 6.0

_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "runner_up": pa.string(),
        "ambiguous": pa.bool_(),
    }
)


class _HashedNgrams:
    """Hashed character n-grams for a batch of texts. Non-letters, except marks, become spaces."""

    def __init__(self, texts: Sequence[str]):
        chars = Characters(texts)
        letters = chars.map(
            lambda c: lowercase_code_point(c) if c.isalpha() or is_mark(c) else 32,
            np.uint64,
        )
        self._letters = np.append(letters, np.full(max(_ORDERS), 32, np.uint64))
        self._positions = np.flatnonzero(chars.map(str.isalpha, bool))
        text_offsets = np.searchsorted(self._positions, chars.starts)
        self.n_letters = np.diff(text_offsets, append=len(self._positions))
        self.text_no = np.repeat(np.arange(len(texts)), self.n_letters)

    def features(self, chunk: slice = slice(None)) -> list[np.ndarray]:
        """Return one array of feature indices per n-gram order.

        Each n-gram starts one character before a letter and stops at the word boundary.
        """
        positions = self._positions[chunk]
        hashes = extend_hash(np.uint64(0), self._letters[positions - 1])
        features = []
        for order in range(2, max(_ORDERS) + 1):
            letters = self._letters[positions]
            hashes = extend_hash(hashes, letters)
            positions = positions + (letters != 32)
            if order in _ORDERS:
                features.append(top_bits(hashes, _FEATURE_BITS))
        return features

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the margin for each text and bit, averaging the weights over its letters."""
        sums = np.zeros((len(self.n_letters), weights.shape[1]))
        for offset in range(0, len(self.text_no), CHARS_PER_BATCH):
            chunk = slice(offset, offset + CHARS_PER_BATCH)
            rows = sum(
                weights.take(features, axis=0) for features in self.features(chunk)
            )
            starts = np.flatnonzero(np.diff(self.text_no[chunk], prepend=-1))
            sums[self.text_no[chunk][starts]] += np.add.reduceat(rows, starts)
        return sums / np.maximum(self.n_letters, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``codewords`` (bits encoded as 1 and -1) and ``reliability`` have one row per language.
    ``weights`` has one row per hashed n-gram and one column per bit. A prediction is ambiguous if
    its score exceeds the runner-up's by less than ``min_lead``.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    min_lead: float

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text against each language's codeword."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        pos_weights = self.reliability * (self.codewords > 0)
        return (
            positive_loss @ pos_weights.T
            + negative_loss @ (self.reliability - pos_weights).T
        )

    def predict(self, texts: Sequence[str]) -> pa.Array:
        """Predict a batch of texts, returning the fields that :func:`with_language` adds."""
        if not self.languages:
            return pa.array(
                [(UNDETERMINED, 0.0, None, False)] * len(texts), _RESULT_TYPE
            )
        ngrams = _HashedNgrams(texts)
        distances = self.distances(ngrams.margins(self.weights))
        scores = np.exp(distances.min(axis=1, keepdims=True) - distances)
        # Pad with a "no language" column so that a single-language model has a null runner-up.
        scores = np.pad(scores / scores.sum(axis=1, keepdims=True), ((0, 0), (0, 1)))
        top_two = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        best_score, runner_up_score = np.take_along_axis(scores, top_two, axis=1).T
        names = np.array([*self.languages, None])[top_two]
        has_letter = ngrams.n_letters > 0
        columns = [
            np.where(has_letter, names[:, 0], UNDETERMINED),
            np.where(has_letter, best_score, 0.0),
            np.where(has_letter, names[:, 1], None),
            has_letter & (best_score - runner_up_score < self.min_lead),
        ]
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, _RESULT_TYPE)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(_RESULT_TYPE))


def fit_languages(
    docs: DataFrame,
    max_docs: int = 2_000,
    max_chars: int = 4_000_000,
    min_lead: float = 0.2,
) -> LanguageModel:
    """Fit a language classifier on the ``text`` of documents with a non-null ``lang``.

    Training uses whole texts, limited to ``max_docs`` documents and ``max_chars`` characters and
    roughly balanced across languages; allow a few hundred documents per language. Texts without
    letters are ignored.
    """
    texts, langs = fetch_examples(
        labelled_sample(docs, docs, "lang", max_docs), max_chars
    )
    examples = [
        (parts, lang)
        for parts, lang in zip(map(_split_snippets, texts), langs)
        if parts
    ]
    languages = tuple(sorted({lang for _, lang in examples}))
    codewords = make_codewords(len(languages))
    weights = np.zeros((2**_FEATURE_BITS, codewords.shape[1]), np.float32)
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, weights, np.ones(codewords.shape), min_lead
        )

    snippets = [snippet for parts, _ in examples for snippet in parts]
    n_snippets = np.array([len(parts) for parts, _ in examples])
    classes = np.repeat([languages.index(lang) for _, lang in examples], n_snippets)
    # Long documents often quote other languages, so downweight their snippets.
    sample_weights = np.repeat(
        np.minimum(1, np.median(n_snippets) / n_snippets), n_snippets
    )
    _fit_bit_classifiers(weights, snippets, codewords[classes], sample_weights)

    margins = np.concatenate(
        [_HashedNgrams(batch).margins(weights) for batch in batch_texts(snippets)]
    )
    n_correct = np.ones(codewords.shape)
    np.add.at(
        n_correct, classes, sample_weights[:, None] * (margins * codewords[classes] > 0)
    )
    # Scale so that the distance between neighbouring codewords approximates their log-odds.
    scale = codewords.shape[1] / _min_hamming_distance(codewords)
    reliability = scale * n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codewords, weights, reliability, min_lead)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``, based on ``text``.

    Texts are not truncated. Null texts and texts without letters are labelled ``und`` with score
    0, as are all texts if the model has no languages. Ties are broken by language name and flagged
    as ambiguous. Rows are processed independently: duplicates are preserved and empty input gives
    empty output. Other columns, including nulls, pass through unless an output has the same name.
    """
    return with_fields(docs, predict_in_batches(model.predict, _RESULT_TYPE, "text"))


def make_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one row of 1 and -1 values per language.

    Uses an exhaustive code for a few languages, and otherwise the random code with the largest
    minimum Hamming distance among those generated.
    """
    if n_languages < 2:
        return np.ones((n_languages, 1), int)
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced = np.tile(
        np.arange(n_languages)[:, None] % 2, math.ceil(10 * math.log2(n_languages))
    )
    codes = (2 * rng.permuted(balanced, axis=0) - 1 for _ in range(50))
    return max(codes, key=_min_hamming_distance)


def _min_hamming_distance(codewords: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    agreement = (codewords @ codewords.T)[np.triu_indices(len(codewords), 1)]
    return (codewords.shape[1] - agreement.max()) // 2


def _split_snippets(text: str) -> list[str]:
    parts = (
        text[start : start + _SNIPPET_CHARS]
        for start in range(0, len(text), _SNIPPET_CHARS)
    )
    return [part for part in parts if any(map(str.isalpha, part))]


def _fit_bit_classifiers(
    weights: np.ndarray,
    snippets: Sequence[str],
    bits: np.ndarray,
    sample_weights: np.ndarray,
) -> None:
    """Fit each column of ``weights`` in place to ``bits``, using AdaGrad on the logistic loss."""
    rng = np.random.default_rng(0)
    steps_per_epoch = math.ceil(len(snippets) / _SNIPPETS_PER_STEP)
    squared_grad_sum = np.full_like(weights, 1e-3)
    for _ in range(math.ceil(_MIN_STEPS / steps_per_epoch)):
        for batch in np.array_split(rng.permutation(len(snippets)), steps_per_epoch):
            ngrams = _HashedNgrams([snippets[i] for i in batch])
            error_prob = np.exp(-np.logaddexp(0, bits[batch] * ngrams.margins(weights)))
            grads = (
                -bits[batch]
                * error_prob
                * (sample_weights[batch] / ngrams.n_letters)[:, None]
            )
            feature_ids, inverse = np.unique(
                np.concatenate(ngrams.features()), return_inverse=True
            )
            text_ids = np.tile(ngrams.text_no, len(_ORDERS))
            gradient = np.stack(
                [np.bincount(inverse, grad[text_ids]) for grad in grads.T], axis=1
            )
            squared_grad_sum[feature_ids] += gradient**2
            weights[feature_ids] -= (
                _STEP_SIZE * gradient / np.sqrt(squared_grad_sum[feature_ids])
            )
