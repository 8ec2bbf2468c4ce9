"""Secret detection in text, using fixed rules and formats inferred from labelled credentials.

Rule matches in the corpus provide credentials labelled by kind, and callers can add their own. Each
credential is reduced to its shape, a string of character classes, so no secret is ever collected
to the driver. A probabilistic automaton is inferred from the shapes of each kind. Every token, and
every separator-delimited substring of it, is then scored by the log-likelihood ratio between the
best automaton and a background model of the corpus's ordinary text.
"""

import math
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    isnotnull,
    lit,
    translate,
    when,
    xxhash64,
)

from shelfcast.llm.automata import END_SYMBOL, Automaton, infer_automaton
from shelfcast.llm.batches import (
    get_byte_buffers,
    map_texts,
    aggregate_counts,
    iter_text_chunks,
)
from shelfcast.llm.corpus import sanitize_text
from shelfcast.operators.sampling import hash_sample
from shelfcast.sources.scratch import materialize

# Each rule is (kind, regex whose first group captures the secret, minimum secret length).
DETECTION_RULES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
WHOLE_MATCH, SECRET_VALUE = 0, 1
INFERRED_KIND = "format"
SECRET_KINDS = (*(kind for kind, _, _ in DETECTION_RULES), INFERRED_KIND)
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)

# Character classes used in shapes. Each class is represented by its first character.
CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
CHAR_CLASSES += tuple("+/_.=-")
ALPHABET = "".join(CHAR_CLASSES)
SHAPE_SYMBOLS = "".join(chars[0] * len(chars) for chars in CHAR_CLASSES)
_SHAPE_TRANSLATION = str.maketrans(ALPHABET, SHAPE_SYMBOLS)
# Maps a byte to its 1-based index in the alphabet. All other bytes map to 0, a token boundary.
_BYTE_TO_CODE = np.array(
    [ALPHABET.find(chr(byte)) + 1 for byte in range(256)], np.uint16
)
_CODE_COUNT = len(ALPHABET) + 1
# Log of the character class size, indexed by code.
_LOG_CLASS_SIZES = np.log([1, *(len(chars) for chars in CHAR_CLASSES for _ in chars)])
# These characters can delimit a credential on either side, and can also appear inside one.
SEPARATORS = "/.="

# Publicly documented token formats, as (prefix, suffix character set, suffix length).
_BASE62 = string.ascii_letters + string.digits
KNOWN_TOKEN_FORMATS = (
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _BASE62 + "_-", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62 + "_-", 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "-", 50),
)
EXAMPLES_PER_FORMAT = 300

Span = tuple[str, int, int]


@dataclass(frozen=True)
class ScanSettings:
    """Settings for learning and matching credential formats. They do not affect the fixed rules.

    Attributes:
        sample_shapes: Maximum number of credentials sampled per kind to infer its automaton.
        max_example_length: Longer credentials are excluded from training but still detected.
        min_examples: Minimum number of credentials needed to infer an automaton for a kind.
        min_log_odds: Detection threshold, in nats, on a token's log-likelihood ratio between a
            format and the background model.
    """

    sample_shapes: int = 1000
    max_example_length: int = 256
    min_examples: int = 20
    significance: float = 0.05
    min_log_odds: float = 15.0
    seed: int = 0


def _find_rule_spans(texts: pa.Array, group: int) -> list[list[Span]]:
    """Return, per text, the ``group`` spans of each rule's leftmost non-overlapping matches.

    Matches whose secret is shorter than the rule's minimum length are skipped.
    """
    spans = [[] for _ in range(len(texts))]
    for kind, pattern, min_length in DETECTION_RULES:
        # Prefilter with Arrow, which cannot list matches but rules out most texts much faster.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans[row] += [
                (kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            ]
    return spans


@dataclass(frozen=True)
class SecretScanner:
    """A secret detector that combines the fixed rules with learned credential formats.

    Attributes:
        formats: The automaton for each kind of credential.
        ordinary: Background bigram model, as log P(character | previous character).
    """

    formats: dict[str, Automaton]
    ordinary: np.ndarray
    settings: ScanSettings

    @cached_property
    def _gains(self) -> np.ndarray:
        """Non-negative upper bound on what each code bigram adds to any substring's log odds."""
        start_delimiters = [0, *_BYTE_TO_CODE[list(SEPARATORS.encode())]]
        end_delimiters = [*start_delimiters, _BYTE_TO_CODE[ord("-")]]
        base_gains = -self.ordinary - _LOG_CLASS_SIZES
        gains = np.maximum(base_gains, 0)
        gains[start_delimiters, 1:] = np.maximum(
            gains[start_delimiters, 1:], base_gains[0, 1:]
        )
        gains[1:, end_delimiters] = np.maximum(
            gains[1:, end_delimiters], base_gains[1:, :1]
        )
        gains[0, 0] = 0
        return gains.ravel()

    def _candidates(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield the offset and text of each token in which a substring might reach the threshold.

        A token is a maximal run of `ALPHABET` characters, with trailing dots and dashes stripped.
        """
        codes = _BYTE_TO_CODE.take(
            np.frombuffer(f" {text} ".encode("ascii", "replace"), np.uint8)
        )
        in_alphabet = codes > 0
        token_spans = np.flatnonzero(in_alphabet[:-1] != in_alphabet[1:]).reshape(-1, 2)
        upper_bounds = np.add.reduceat(
            self._gains.take(codes[:-1] * _CODE_COUNT + codes[1:]), token_spans[:, 0]
        )
        for start, end in token_spans[
            upper_bounds >= self.settings.min_log_odds
        ].tolist():
            if token := text[start:end].rstrip(".-"):
                yield start, token

    def log_odds(self, token: str) -> float:
        """Return a token's log-likelihood ratio between its best format and the background model."""
        shape = token.translate(_SHAPE_TRANSLATION)
        best_log_prob = max(
            automaton.log_likelihood(shape) for automaton in self.formats.values()
        )
        if best_log_prob == -math.inf:
            return best_log_prob
        emission_cost = sum(
            shape.count(chars[0]) * math.log(len(chars)) for chars in CHAR_CLASSES
        )
        codes = _BYTE_TO_CODE[np.frombuffer(f" {token} ".encode(), np.uint8)]
        return (
            best_log_prob - emission_cost - self.ordinary[codes[:-1], codes[1:]].sum()
        )

    def _likely_stretches(self, token: str) -> Iterator[tuple[int, int]]:
        """Yield the best `SEPARATORS`-delimited span per end and state, if it reaches the threshold.

        As in Viterbi decoding, only the best path into each state is kept, so the running time is
        linear in the token length.
        """
        transitions = [automaton.moves for automaton in self.formats.values()]
        codes, paths = _BYTE_TO_CODE[list(token.encode())].tolist(), {}
        for pos, (symbol, code) in enumerate(
            zip(token.translate(_SHAPE_TRANSLATION), codes)
        ):
            background = self.ordinary.item(codes[pos - 1], code)
            candidates = [
                (*key, score - background, start)
                for key, (score, start) in paths.items()
            ]
            if pos == 0 or token[pos - 1] in SEPARATORS:
                candidates += [
                    (format_idx, 0, -self.ordinary.item(0, code), pos)
                    for format_idx in range(len(transitions))
                ]
            paths = {}
            for format_idx, state, score, start in candidates:
                if symbol in transitions[format_idx][state]:
                    weight, next_state = transitions[format_idx][state][symbol]
                    path = (score + weight - _LOG_CLASS_SIZES.item(code), start)
                    paths[format_idx, next_state] = max(
                        path, paths.get((format_idx, next_state), path)
                    )
            if pos + 1 == len(token) or token[pos + 1] in SEPARATORS:
                threshold = self.settings.min_log_odds + self.ordinary.item(code, 0)
                for (format_idx, state), (score, start) in paths.items():
                    if (
                        score
                        + transitions[format_idx][state].get(
                            END_SYMBOL, (-math.inf, 0)
                        )[0]
                        >= threshold
                    ):
                        yield start, pos + 1

    def _run_spans(self, token: str) -> list[tuple[int, int]]:
        """Return the secret spans within a token, merging any that overlap.

        Tries the value in ``name=value`` first, then the whole token. Whatever remains unmatched
        is searched for separator-delimited substrings.
        """
        spans, remainder = [], token
        for start in dict.fromkeys((token.rstrip("=").rfind("=") + 1, 0)):
            if self.log_odds(token[start:]) >= self.settings.min_log_odds:
                spans = [(start, len(token))]
                remainder = token[:start].removesuffix("=")
                break
        if any(separator in token for separator in SEPARATORS):
            spans += self._likely_stretches(remainder)
        merged = []
        for start, end in sorted(spans):
            if merged and start < merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        return merged

    def _format_spans(self, text: str) -> Iterator[Span]:
        """Yield the spans of tokens and token substrings that match a credential format."""
        for offset, token in self._candidates(text):
            for start, end in self._run_spans(token):
                yield INFERRED_KIND, offset + start, offset + end

    def _scan(self, texts: pa.Array, group: int) -> list[list[Span]]:
        spans_per_text = _find_rule_spans(texts, group)
        for text, spans in zip(texts.to_pylist(), spans_per_text):
            rule_mask = np.zeros(len(text), bool)
            for _, start, end in spans:
                rule_mask[start:end] = True
            inferred = self._format_spans(text)
            spans += [
                (kind, start, end)
                for kind, start, end in inferred
                if not rule_mask[start:end].all()
            ]
            spans.sort(key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
        return spans_per_text

    def spans(self, text: Column | str) -> Column:
        """Return a full text's secrets as `SPANS_SCHEMA`, sorted by start, then `SECRET_KINDS` order.

        Offsets are in code points, and the end is exclusive. A rule's span covers its whole match,
        so an assignment's span starts at the name. Spans of different kinds can overlap, but format
        spans fully covered by rule spans are dropped. A null or empty text has no spans.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self._scan(texts, WHOLE_MATCH), pa.list_(_SPAN_ARROW_TYPE))

        return map_texts(text, scan_batch, SPANS_SCHEMA)

    def redact(self, text: Column | str, marker: str = "[SECRET]") -> Column:
        """Replace each secret, or group of overlapping secrets, with ``marker``. Null stays null.

        For an assignment, only the value is redacted and the name is kept.
        """

        def replace_spans(original: str, spans: list[Span]) -> str:
            parts, cursor = [], 0
            for _, start, end in spans:
                if start >= cursor:
                    parts += [original[cursor:start], marker]
                cursor = max(cursor, end)
            return "".join([*parts, original[cursor:]])

        def redact_batch(texts: pa.Array) -> pa.Array:
            spans_per_text = self._scan(texts, SECRET_VALUE)
            return pa.array(
                map(replace_spans, texts.to_pylist(), spans_per_text), pa.string()
            )

        return when(isnotnull(text), map_texts(text, redact_batch, "string"))


def _extract_credentials(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of every rule match."""
    credential_type = pa.struct({"kind": pa.string(), "value": pa.string()})

    def extract_batch(texts: pa.Array) -> pa.Array:
        results = []
        for text, spans in zip(texts, _find_rule_spans(texts, SECRET_VALUE)):
            text_str = text.as_py() if spans else ""
            results.append([(kind, text_str[start:end]) for kind, start, end in spans])
        return pa.array(results, pa.list_(credential_type))

    credentials = map_texts(
        "text", extract_batch, "array<struct<kind: string, value: string>>"
    )
    return docs.select(inline(credentials))


def _sample_shapes(
    credentials: DataFrame, settings: ScanSettings
) -> dict[str, list[str]]:
    """Return the shapes of a bounded sample of distinct credentials, keyed by kind."""
    value = col("value")
    is_valid = value.rlike(
        f"\\A[{re.escape(ALPHABET)}]{{1,{settings.max_example_length}}}\\z"
    )
    shape = translate(value, ALPHABET, SHAPE_SYMBOLS).alias("shape")
    labelled = credentials.filter(col("kind").isNotNull() & is_valid)
    shapes = materialize(
        labelled.select("kind", shape, xxhash64(value).alias("lot")).distinct()
    )

    def sample_kind(kind: str) -> list[str]:
        kind_shapes = shapes.filter(col("kind") == kind)
        sampled = hash_sample(kind_shapes, settings.sample_shapes, settings.seed)
        return [row.shape for row in sampled.collect()]

    eligible_kinds = (
        shapes.groupBy("kind").count().filter(col("count") >= settings.min_examples)
    )
    return {kind: sample_kind(kind) for kind, _ in eligible_kinds.collect()}


def _generate_known_format_shapes(seed: int) -> dict[str, list[str]]:
    """Generate shapes of random tokens in `KNOWN_TOKEN_FORMATS`, so they need no corpus examples."""
    rng = random.Random(seed)
    return {
        prefix: [
            "".join([prefix, *rng.choices(charset, k=length)]).translate(
                _SHAPE_TRANSLATION
            )
            for _ in range(EXAMPLES_PER_FORMAT)
        ]
        for prefix, charset, length in KNOWN_TOKEN_FORMATS
    }


def _fit_background_model(docs: DataFrame) -> np.ndarray:
    """Estimate character bigram log probabilities from all texts, excluding rule matches."""

    def count_bigrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_text_chunks(batch["text"]):
            for _, pattern, _ in DETECTION_RULES:
                chunk = pc.replace_substring_regex(chunk, pattern, " ")
            codes = _BYTE_TO_CODE[get_byte_buffers(chunk)[0]]
            bigram_counts = np.bincount(
                codes[:-1] * _CODE_COUNT + codes[1:], minlength=counts.size
            )
            counts += bigram_counts.reshape(counts.shape)

    padded = docs.select(
        concat(lit(" "), sanitize_text("text"), lit(" ")).alias("text")
    )
    counts = aggregate_counts(padded, (_CODE_COUNT, _CODE_COUNT), count_bigrams)
    # Boundary-boundary bigrams carry no information about tokens, and their count depends on batching.
    counts[0, 0] = 0
    # Smooth with a prior that digits tend to follow digits, and letters follow letters of the same case.
    char_type = np.array(
        [c.isdigit() + 2 * c.islower() + 3 * c.isupper() for c in " " + ALPHABET]
    )
    smoothed = counts + np.where(char_type[:, None] == char_type, 2.0, 0.05)
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def fit_secret_scanner(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    settings: ScanSettings = ScanSettings(),
) -> SecretScanner:
    """Fit the credential formats and the background model on the ``text`` of all ``docs``.

    ``credentials`` adds labelled examples (``kind`` and ``value``) for a small number of kinds.
    Credentials are deduplicated. Null texts, kinds and values are ignored, as are other columns.
    A scanner fitted on an empty table still applies the fixed rules and `KNOWN_TOKEN_FORMATS`.
    """
    labelled = _extract_credentials(docs)
    if credentials is not None:
        labelled = labelled.unionByName(credentials.select("kind", "value"))
    shapes = _generate_known_format_shapes(settings.seed) | _sample_shapes(
        labelled, settings
    )
    formats = {
        kind: infer_automaton(examples, settings.significance)
        for kind, examples in shapes.items()
    }
    return SecretScanner(formats, _fit_background_model(docs), settings)
