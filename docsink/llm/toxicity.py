"""Document- and sentence-level toxicity detection, trained on document labels only.

This is multiple-instance learning with a noisy-or (Maron and Lozano-Pérez, 1998; Viola, Platt
and Zhang, 2005). A logistic model over hashed words and word prefixes gives each sentence a
probability, and a document is clean only if all its sentences are. Weights are non-negative,
so adding harmless text cannot mask toxic content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docsink.llm.characters import (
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

THRESHOLD = 0.5

_FEATURE_BITS = 48
_FILTER_BITS = 22
_STEM_LENGTHS = range(3, 9)
# Longer runs of letters, as in scripts without spaces, are split into multiple words.
_WORD_CHARS = 24
_STOPS = ".!?"
_ALWAYS_ENDS = "\n\r。！？"

# A feature is a candidate if it occurs in toxic documents more often than expected by chance.
_MIN_TOXIC_DOCS = 2
_MIN_LOG_LIKELIHOOD_RATIO = 3.5
# Significance level for candidates, corrected for the number of features tested.
_CLEAR_FEATURE_THRESHOLD = 0.01

_TRAINING_STEPS = 250
_LEARNING_RATE = 0.3
_SENTENCE_DROPOUT_RATE = 0.7
# The L1 penalty scales with the square root of the number of toxic examples. Ambiguous
# (non-significant) features get an additional penalty.
_L1_PENALTY = 0.005
_AMBIGUOUS_L1_PENALTY = 0.5
# The evidence at which a sentence has a 50% probability of being toxic.
_EVIDENCE_MIDPOINT = 8.0
# Noisy-or leak: the approximate probability of a toxic label with no toxic sentence.
_LEAK = 0.01

_SENTENCE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64(), "text": pa.string()}
)
_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "predicted": pa.int32(),
        "offending": pa.list_(_SENTENCE_TYPE),
    }
)


class _Sentences:
    """Sentence spans and feature occurrences for a batch of texts, skipping wordless sentences."""

    def __init__(self, texts: Sequence[str]):
        self.characters = chars = Characters(texts)
        ends = chars.map(_ALWAYS_ENDS.__contains__, bool)
        ends[1:] |= (
            chars.map(_STOPS.__contains__, bool)[:-1] & chars.map(str.isspace, bool)[1:]
        )
        ends = np.flatnonzero(ends)

        letters = chars.map(
            lambda c: lowercase_code_point(c) if c.isalnum() or is_mark(c) else 0,
            np.uint64,
        )
        word_starts, word_lengths = _find_word_spans(letters > 0)
        end_indices, word_to_sentence = np.unique(
            np.searchsorted(ends, word_starts), return_inverse=True
        )
        self.starts = ends[end_indices - 1] + 1
        self.ends = ends[end_indices] + 1
        self.text_no = chars.text_of(self.starts)

        self.features, word_no = _hash_word_features(letters, word_starts, word_lengths)
        self.sentence_no = word_to_sentence[word_no]

    def describe(self, sentence_no: int, score: float) -> dict:
        """Return a sentence's trimmed text, score and code point offsets within its document."""
        raw_text = self.characters.joined[
            self.starts[sentence_no] : self.ends[sentence_no]
        ]
        text = raw_text.strip()
        start = (
            self.starts[sentence_no] - self.characters.starts[self.text_no[sentence_no]]
        )
        start += len(raw_text) - len(raw_text.lstrip())
        return {"start": start, "end": start + len(text), "score": score, "text": text}


def _find_word_spans(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of true values, split every ``_WORD_CHARS`` values."""
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    n_segments = -((starts - ends) // _WORD_CHARS)
    segment_no = np.arange(n_segments.sum()) - np.repeat(
        n_segments.cumsum() - n_segments, n_segments
    )
    starts = np.repeat(starts, n_segments) + segment_no * _WORD_CHARS
    return starts, np.minimum(np.repeat(ends, n_segments) - starts, _WORD_CHARS)


def _hash_word_features(
    letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its prefixes, returning the hashes and their word indices."""
    word_no = np.arange(len(starts))
    hashes = np.zeros(len(starts), np.uint64)
    features = []
    for length in range(1, _WORD_CHARS + 1):
        hashes = extend_hash(hashes, letters[starts[word_no] + length - 1])
        if length in _STEM_LENGTHS:
            features.append((hashes, word_no))
        is_word_end = lengths[word_no] == length
        features.append(
            (extend_hash(hashes[is_word_end], np.uint64(1)), word_no[is_word_end])
        )
        word_no = word_no[~is_word_end]
        hashes = hashes[~is_word_end]
    hashes, word_no = map(np.concatenate, zip(*features))
    return top_bits(hashes, _FEATURE_BITS), word_no


def _lookup_features(
    features: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``features`` in the sorted ``vocabulary`` and return the matching indices in each."""
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[vocabulary >> (_FEATURE_BITS - _FILTER_BITS)] = True
    candidate_indices = np.flatnonzero(
        prefilter[features >> (_FEATURE_BITS - _FILTER_BITS)]
    )
    vocab_indices = np.searchsorted(vocabulary, features[candidate_indices]).clip(
        max=len(vocabulary) - 1
    )
    is_match = vocabulary[vocab_indices] == features[candidate_indices]
    return candidate_indices[is_match], vocab_indices[is_match]


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return each sentence's negative log probability of being clean, which the noisy-or sums.

    Zero evidence gives exactly 0, so length alone never makes a text toxic.
    """
    return np.logaddexp(0, evidence - _EVIDENCE_MIDPOINT) - np.logaddexp(
        0, -_EVIDENCE_MIDPOINT
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that scores a sentence by summing the ``weights`` of its hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> pa.Array:
        """Score a batch of texts, returning the fields that :func:`with_toxicity` adds."""
        sentences = _Sentences(texts)
        text_no = sentences.text_no
        match_indices, feature_no = _lookup_features(sentences.features, self.features)
        evidence = np.bincount(
            sentences.sentence_no[match_indices], self.weights[feature_no], len(text_no)
        )
        hazards = _hazard(evidence)
        sentence_scores = -np.expm1(-hazards)
        doc_scores = np.abs(np.expm1(-np.bincount(text_no, hazards, len(texts))))

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_no, sentence_scores)
        is_offending = (doc_scores[text_no] >= THRESHOLD) & (
            sentence_scores >= THRESHOLD * max_scores[text_no]
        )
        offending = [[] for _ in texts]
        for sentence_no in np.flatnonzero(is_offending):
            offending[text_no[sentence_no]].append(
                sentences.describe(sentence_no, sentence_scores[sentence_no])
            )
        columns = [doc_scores, (doc_scores >= THRESHOLD).astype(np.int32), offending]
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, _RESULT_TYPE)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(_RESULT_TYPE))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 8_000,
    max_chars: int = 20_000_000,
) -> ToxicityModel:
    """Train a sentence-level model from document ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

    Training uses the full texts of at most ``max_docs`` documents and ``max_chars`` characters in
    total. About half the sample is toxic if enough toxic documents exist. Null labels are
    ignored. Unless both toxic and clean examples are present, the model flags nothing.
    """
    texts, targets = fetch_examples(
        labelled_sample(docs, labels, "toxic", max_docs), max_chars
    )
    # Deduplicate examples so copies do not count as independent evidence for their rare words.
    examples = sorted({(text, bool(label)) for text, label in zip(texts, targets)})
    return _fit(
        [text for text, _ in examples], np.array([label for _, label in examples], bool)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every sentence in ``text`` and add ``score``, ``predicted`` and ``offending``.

    ``score`` is the probability that at least one sentence is toxic, and ``predicted`` is 1 when
    it is at least 0.5. For those documents, ``offending`` lists the sentences with at least half
    the highest sentence score, each with ``start`` and ``end`` (zero-based code point offsets),
    ``score`` and ``text``. Texts that are null or contain no words score 0.

    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    Other columns, including nulls, pass through unless a result column has the same name.
    """
    return with_fields(docs, predict_in_batches(model.predict, _RESULT_TYPE, "text"))


def _fit(texts: Sequence[str], is_toxic: np.ndarray) -> ToxicityModel:
    candidates, is_significant = _select_candidate_features(texts, is_toxic)
    if not len(candidates):
        return ToxicityModel(candidates, np.zeros(0))
    batch_arrays, n_texts, n_sentences = [], 0, 0
    for batch in batch_texts(texts):
        sentences = _Sentences(batch)
        match_indices, feature_no = _lookup_features(sentences.features, candidates)
        sentence_no = sentences.sentence_no[match_indices] + n_sentences
        batch_arrays.append((feature_no, sentence_no, sentences.text_no + n_texts))
        n_texts = n_texts + len(batch)
        n_sentences = n_sentences + len(sentences.text_no)
    weights = _maximize_likelihood(
        *map(np.concatenate, zip(*batch_arrays)), is_toxic, is_significant
    )
    return ToxicityModel(candidates[weights > 0], weights[weights > 0])


def _select_candidate_features(
    texts: Sequence[str], is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features associated with toxic documents using a likelihood-ratio test.

    Returns the sorted features and a mask of those that are statistically significant.
    """
    if is_toxic.all() or not is_toxic.any():
        return np.zeros(0, np.int64), np.zeros(0, bool)

    def iter_distinct_doc_features(toxic: bool):
        for batch in batch_texts(
            text for text, label in zip(texts, is_toxic) if label == toxic
        ):
            sentences = _Sentences(batch)
            features, feature_no = np.unique(sentences.features, return_inverse=True)
            pairs = np.sort(
                feature_no * len(batch) + sentences.text_no[sentences.sentence_no]
            )
            yield features[pairs[np.diff(pairs, prepend=-1) > 0] // len(batch)]

    features, n_toxic = np.unique(
        np.concatenate(list(iter_distinct_doc_features(True))), return_counts=True
    )
    features, n_toxic = (
        features[n_toxic >= _MIN_TOXIC_DOCS],
        n_toxic[n_toxic >= _MIN_TOXIC_DOCS],
    )
    n_clean = np.zeros_like(n_toxic)
    for clean_features in iter_distinct_doc_features(False):
        np.add.at(n_clean, _lookup_features(clean_features, features)[1], 1)
    toxic_rate = n_toxic / (n_toxic + n_clean)
    base_rate = is_toxic.mean()
    log_ratio = n_toxic * np.log(toxic_rate / base_rate)
    log_ratio += n_clean * np.log(np.maximum(1 - toxic_rate, 1e-9) / (1 - base_rate))
    is_candidate = (toxic_rate > base_rate) & (log_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    return (
        features[is_candidate],
        len(features) * np.exp(-log_ratio[is_candidate]) < _CLEAR_FEATURE_THRESHOLD,
    )


def _maximize_likelihood(
    feature_no: np.ndarray,
    sentence_no: np.ndarray,
    text_no: np.ndarray,
    is_toxic: np.ndarray,
    is_significant: np.ndarray,
) -> np.ndarray:
    """Fit the weights with projected Adam on the L1-regularized noisy-or loss.

    For significant features, each step drops out most sentences of the toxic documents;
    otherwise a word that always co-occurs with other toxic words would never be learned.
    Ambiguous features only gain weight from documents that no other feature explains.
    """
    active_sentences, sentence_no = np.unique(sentence_no, return_inverse=True)
    text_no = text_no[active_sentences]
    rng = np.random.default_rng(0)

    def compute_gradient(evidence: np.ndarray, dropout_rate: float) -> np.ndarray:
        keep_mask = ~is_toxic[text_no] | (rng.random(len(text_no)) >= dropout_rate)
        doc_hazards = np.bincount(text_no, _hazard(evidence) * keep_mask, len(is_toxic))
        doc_grad = np.where(
            is_toxic, -1 / np.expm1(doc_hazards.clip(max=50) + _LEAK), 1
        )
        sentence_grad = (
            doc_grad[text_no] * keep_mask / (1 + np.exp(_EVIDENCE_MIDPOINT - evidence))
        )
        return np.bincount(feature_no, sentence_grad[sentence_no])

    # Initialize away from zero, where the loss is too flat to outweigh the penalty.
    weights = np.full(len(is_significant), _EVIDENCE_MIDPOINT / 2)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        evidence = np.bincount(sentence_no, weights[feature_no])
        gradient = np.where(
            is_significant,
            compute_gradient(evidence, _SENTENCE_DROPOUT_RATE),
            compute_gradient(evidence, 0),
        )
        gradient += (
            _L1_PENALTY * np.sqrt(is_toxic.sum())
            + _AMBIGUOUS_L1_PENALTY * ~is_significant
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        step_size = _LEARNING_RATE * min(1, 4 * (1 - step / _TRAINING_STEPS))
        weights = np.maximum(
            weights - step_size * first_moment / np.sqrt(second_moment + 1e-12), 0
        )
    return weights
