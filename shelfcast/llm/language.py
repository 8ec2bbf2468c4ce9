"""Language identification with support for multilingual texts.

Each word is modelled as coming from one language, with a likelihood based on its byte n-grams.
Expectation-maximisation (EM) fits each text's mixture proportions, and languages are added greedily
while the log-likelihood gain exceeds a penalty. See Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (TACL 2014).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from shelfcast.llm.batches import (
    get_byte_buffers,
    map_texts,
    lengths_to_offsets,
    aggregate_counts,
    iter_text_chunks,
)
from shelfcast.llm.corpus import sanitize_text

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<lang: string, score: double, shares: map<string, double>>"
NGRAM_ORDERS = (2, 4)
# Limits how much one word can penalise a language, since names and loanwords occur in all of them.
WORD_LIKELIHOOD_FLOOR = 1e-4
CANDIDATE_LANGUAGE_SHARE = 0.1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_BYTES = np.uint8(
    [byte * (byte > 127 or chr(byte).isalpha()) for byte in range(256)]
)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for model size and mixture fitting.

    Attributes:
        hash_bits: N-grams are hashed into 2 ** hash_bits buckets per language.
        max_languages: Limits the size of the model, which every task loads. Exceeding it raises.
        smoothing: Interpolation weight of the n-gram frequencies pooled across all languages.
        penalty: An additional language must raise the log likelihood by this times ln(1 + words).
        tolerance: EM converges when no proportion changes by more than this in one iteration.
    """

    hash_bits: int = 17
    max_languages: int = 256
    smoothing: float = 0.01
    penalty: float = 2.0
    tolerance: float = 1e-3


def _hash_word_ngrams(
    texts: pa.Array, hash_bits: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash the byte n-grams within each word. Every text must end in a space.

    Returns the hash buckets for each n-gram order (one per letter byte and word end), each word's
    start offset in those arrays, and the word count of each text.
    """
    data, offsets = get_byte_buffers(pc.utf8_lower(texts))
    letters = _LETTER_BYTES[data]
    is_letter = letters > 0
    ends_word = np.roll(is_letter, 1) & ~is_letter
    symbols = letters[is_letter | ends_word].astype(np.uint32)
    continues_word = np.roll(symbols > 0, 1)
    ngrams, buckets_by_order = symbols, []
    for order in range(2, max(NGRAM_ORDERS) + 1):
        ngrams = (np.roll(ngrams, 1) * continues_word) << 8 | symbols
        if order in NGRAM_ORDERS:
            buckets_by_order.append(
                (ngrams * _HASH_MULTIPLIER + (order << 29)) >> (32 - hash_bits)
            )
    word_counts = np.diff(np.searchsorted(np.flatnonzero(ends_word), offsets))
    return buckets_by_order, np.flatnonzero(~continues_word), word_counts


def _sum_by_text(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Sum per-word values by text along the last axis. Every text must have at least one word."""
    return np.add.reduceat(values, lengths_to_offsets(word_counts)[:-1], axis=-1)


def fit_proportions(
    likelihood: np.ndarray, word_counts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Fit ``[language, text]`` mixture proportions to ``[language, word]`` likelihoods by EM.

    Convergence is checked per text, so results do not depend on the other texts in the batch.
    """
    shares = np.full(
        (len(likelihood), len(word_counts)), 1 / len(likelihood), likelihood.dtype
    )
    active = np.arange(len(word_counts))
    while len(active):
        joint = np.repeat(shares[:, active], word_counts, axis=1) * likelihood
        updated = _sum_by_text(joint / joint.sum(axis=0), word_counts) / word_counts
        unconverged = np.abs(updated - shares[:, active]).max(axis=0) > tolerance
        shares[:, active] = updated
        if not unconverged.all():
            likelihood = likelihood.compress(
                np.repeat(unconverged, word_counts), axis=1
            )
            active = active[unconverged]
            word_counts = word_counts[unconverged]
    return shares


def select_mixtures(
    likelihood: np.ndarray,
    word_counts: np.ndarray,
    initial_lang: np.ndarray,
    settings: LanguageSettings,
) -> np.ndarray:
    """Greedily add languages to each text's ``initial_lang`` while the penalised likelihood rises."""
    shares = np.zeros((len(likelihood), len(word_counts)))
    active = np.arange(len(word_counts))
    selected = initial_lang[None]
    shares[initial_lang, active] = 1
    mixture = np.take_along_axis(
        likelihood, np.repeat(selected, word_counts, axis=1), axis=0
    )[0]
    while len(active) and len(selected) < len(likelihood):
        candidate_scores = _sum_by_text(
            np.log(
                CANDIDATE_LANGUAGE_SHARE * likelihood
                + (1 - CANDIDATE_LANGUAGE_SHARE) * mixture
            ),
            word_counts,
        )
        np.put_along_axis(candidate_scores, selected, -np.inf, axis=0)
        selected = np.vstack([selected, candidate_scores.argmax(axis=0)])
        components = np.take_along_axis(
            likelihood, np.repeat(selected, word_counts, axis=1), axis=0
        )
        fitted_shares = fit_proportions(components, word_counts, settings.tolerance)
        new_mixture = (np.repeat(fitted_shares, word_counts, axis=1) * components).sum(
            axis=0
        )
        improved = _sum_by_text(
            np.log(new_mixture / mixture), word_counts
        ) > settings.penalty * np.log1p(word_counts)
        word_mask = np.repeat(improved, word_counts)
        active = active[improved]
        selected = selected[:, improved]
        word_counts = word_counts[improved]
        likelihood = likelihood.compress(word_mask, axis=1)
        mixture = new_mixture[word_mask]
        shares[selected, active] = fitted_shares[:, improved]
    return shares / shares.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages in code point order, log text counts and log n-gram frequencies."""

    languages: list[str]
    log_prior: np.ndarray
    log_frequency: np.ndarray
    settings: LanguageSettings

    def _infer(self, texts: pa.Array) -> list[dict]:
        """Return one prediction per text. Every text must contain at least one letter."""
        buckets_by_order, word_starts, word_counts = _hash_word_ngrams(
            texts, self.settings.hash_bits
        )
        buckets_by_order = [buckets.astype(np.intp) for buckets in buckets_by_order]
        byte_scores = (
            sum(row.take(buckets) for buckets in buckets_by_order)
            for row in self.log_frequency
        )
        word_scores = [np.add.reduceat(values, word_starts) for values in byte_scores]
        # N-grams of different orders overlap, so average their log likelihoods instead of summing.
        log_likelihood = np.array(word_scores) / len(NGRAM_ORDERS)
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=0)) + np.float32(
            WORD_LIKELIHOOD_FLOOR
        )
        log_likelihood = np.log(likelihood)
        log_prior = self.log_prior[:, None]
        initial_lang = (_sum_by_text(log_likelihood, word_counts) + log_prior).argmax(
            axis=0
        )
        shares = select_mixtures(likelihood, word_counts, initial_lang, self.settings)
        top_lang = shares.argmax(axis=0)[None]

        joint = np.repeat(shares.astype(np.float32), word_counts, axis=1) * likelihood
        top_responsibility = np.take_along_axis(
            joint / joint.sum(axis=0), np.repeat(top_lang, word_counts, axis=1), 0
        )
        log_posterior = (
            _sum_by_text(log_likelihood * top_responsibility, word_counts) + log_prior
        )
        odds = np.exp(log_posterior - log_posterior.max(axis=0))
        scores = np.take_along_axis(shares * odds / odds.sum(axis=0), top_lang, axis=0)
        return [
            {
                "lang": self.languages[lang_idx],
                "score": score,
                "shares": [
                    pair for pair in zip(self.languages, text_shares) if pair[1]
                ],
            }
            for lang_idx, score, text_shares in zip(
                top_lang[0], scores[0], shares.T.tolist()
            )
        ]

    def predict(self, text: Column | str) -> Column:
        """Return the full text's main language, score and language shares as `PREDICTION_SCHEMA`.

        The score, from 0 to 1, is the main language's share of the words times the probability
        that those words are in that language. Ties are broken by training text count, then by
        language order. Null texts and texts without letters are `UNDETERMINED` with score 0, as
        are all texts if the model has no languages.
        """
        shares_type = pa.map_(pa.string(), pa.float64())
        arrow_type = pa.struct(
            {"lang": pa.string(), "score": pa.float64(), "shares": shares_type}
        )
        undetermined = {"lang": UNDETERMINED, "score": 0.0, "shares": []}

        def predict_batch(texts: pa.Array) -> pa.Array:
            letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
            if not (self.languages and any(letter_mask)):
                return pa.array([undetermined] * len(texts), arrow_type)
            predictions = iter(self._infer(texts.filter(letter_mask)))
            return pa.array(
                [
                    next(predictions) if has_letter else undetermined
                    for has_letter in letter_mask
                ],
                arrow_type,
            )

        return map_texts(concat(text, lit(" ")), predict_batch, PREDICTION_SCHEMA)


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model by counting ``text`` n-grams per ``lang`` in one pass, without shuffling text.

    Rows with a null language are dropped, null text is treated as empty, and duplicate rows each
    count. Other columns are ignored. An empty DataFrame produces a model with no languages.
    """
    labelled_docs = docs.filter(col("lang").isNotNull())
    doc_counts = sorted(
        labelled_docs.groupBy("lang")
        .count()
        .limit(settings.max_languages + 1)
        .collect()
    )
    if len(doc_counts) > settings.max_languages:
        raise ValueError(
            f"more than {settings.max_languages} languages; raise max_languages"
        )
    languages = [lang for lang, _ in doc_counts]
    num_buckets = 1 << settings.hash_bits

    def update_ngram_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for lang in batch["lang"].unique():
            lang_counts = counts[languages.index(lang.as_py())]
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for buckets in _hash_word_ngrams(chunk, settings.hash_bits)[0]:
                    lang_counts += np.bincount(buckets, minlength=num_buckets)

    texts = labelled_docs.select(
        "lang", concat(sanitize_text("text"), lit(" ")).alias("text")
    )
    counts = aggregate_counts(
        texts, (len(languages), num_buckets), update_ngram_counts
    ).astype(np.float32)
    lang_freq = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Unseen n-grams get the same frequency in every language, so they do not favour any of them.
    pooled_freq = (lang_freq.sum(axis=0) + 1 / num_buckets) / (len(languages) + 1)
    log_frequency = np.log(
        (1 - settings.smoothing) * lang_freq + settings.smoothing * pooled_freq
    )
    return LanguageModel(
        languages, np.log([count for _, count in doc_counts]), log_frequency, settings
    )
