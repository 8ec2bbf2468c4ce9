"""Tokenize texts into a binary column of little-endian unsigned 32-bit token IDs."""

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from tokenizers import Tokenizer

from shelfcast.llm.batches import map_texts

ID_BYTES = 4
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEGMENT_CHARS = 4096
# Byte-level BPE's pre-tokenization regex, and the bytes its vocabulary files store unescaped.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_WORD_END_PATTERN = re.compile(r"\S(?=[ \n])")


def _extract_merge_ranks(tokenizer_config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for plain byte-level BPE with IDs in merge order, else return None."""
    model = tokenizer_config["model"]
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or tokenizer_config.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    non_printable_bytes = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable_bytes)}
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


def _iter_segments(text: str) -> Iterator[str]:
    """Split text into segments at word ends, which byte-level tokens never cross."""
    start = 0
    while word_end := _WORD_END_PATTERN.search(text, start + SEGMENT_CHARS):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


@dataclass(frozen=True)
class _Encoder:
    """Batch encoder that embeds the tokenizer definition, so executors do not need the file.

    When ``ranks`` is set, tiktoken applies the same merges several times faster than
    ``tokenizers``. Texts containing added tokens, and segments too long for tiktoken's regex
    engine, fall back to ``tokenizers``.
    """

    definition: str
    ranks: dict[bytes, int] | None
    added_tokens: list[str]

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def _encode(self, text: str) -> bytes:
        use_fast_path = self.ranks and not any(
            token in text for token in self.added_tokens
        )
        ids = array("I")
        for segment in _iter_segments(text) if use_fast_path else [text]:
            if use_fast_path and len(segment) < 2 * SEGMENT_CHARS:
                ids.fromlist(self._fast.encode_ordinary(segment))
            else:
                ids.fromlist(
                    self._general.encode(segment, add_special_tokens=False).ids
                )
        return ids.tobytes()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._encode, texts.to_pylist()), pa.binary())


def token_ids(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """Encode text as ``tokenizers`` would, without adding special tokens. Null yields no tokens.

    Args:
        tokenizer_path: Path to a tokenizer JSON file on the driver. Defaults to
            `DEFAULT_TOKENIZER` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    tokenizer_config = json.loads(tokenizer_json)
    added_tokens = [
        token["content"] for token in tokenizer_config.get("added_tokens", [])
    ]
    return map_texts(
        text,
        _Encoder(tokenizer_json, _extract_merge_ranks(tokenizer_config), added_tokens),
        "binary",
    )
