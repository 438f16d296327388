"""Byte-level BPE tokenization, split into stages so that repeated words are tokenized only once."""

import codecs
import json
import re
import string
from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Approximate bytes of text per batch, which bounds a task's memory usage.
SLAB_BYTES = 2**20

# The two published pre-tokenization patterns: one keeps whitespace, the other drops it.
KEEP_SPACES_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DROP_SPACES_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The normalizer and pre-tokenizer steps that a tokenizer file lists for each pattern.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
SUPPORTED_PIPELINES = {
    KEEP_SPACES_PATTERN: [{**BYTE_LEVEL, "use_regex": True}],
    DROP_SPACES_PATTERN: [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": DROP_SPACES_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {**BYTE_LEVEL, "use_regex": False},
    ],
}

# These letters and printable ASCII behave the same in every Unicode version, so they are safe to split in Python.
# The dotted capital I is excluded because it lowercases to two characters.
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſ"
NON_LATIN_PATTERN = rf"[^\t\n\r -~{LATIN_LETTERS}]"


def _byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_codes = count(256)
    return "".join(
        chr(byte if byte > 32 and chr(byte).isprintable() else next(fallback_codes))
        for byte in range(256)
    )


def _build_boundary_tables(special_chars: str) -> tuple[bytes, bytes]:
    """Build the two byte translation tables used to detect pre-token boundaries.

    Adjacent bytes form a boundary if the left byte's entry in the first table shares a bit with the right byte's entry
    in the second. Bit 1 marks the start of a whitespace run. Bit 2 marks punctuation after a letter, unless that
    punctuation appears in a special token.
    """
    space_end_bytes = {
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
    punctuation = set(string.punctuation) - set(special_chars)
    left_table = bytes(
        (byte not in space_end_bytes) + 2 * bytes([byte]).isalpha()
        for byte in range(256)
    )
    return left_table, bytes(
        (byte in b" \n") + 2 * (chr(byte) in punctuation) for byte in range(256)
    )


def _flatten_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


class BpeTokenizer:
    """A tokenizer that uses one of the ``SUPPORTED_PIPELINES``. It is loaded once and serialized to the tasks."""

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        steps = _flatten_steps(config["normalizer"], "normalizers") + _flatten_steps(
            config["pre_tokenizer"], "pretokenizers"
        )
        pattern = next(
            (
                pattern
                for pattern, pipeline in SUPPORTED_PIPELINES.items()
                if steps == pipeline
            ),
            None,
        )
        added_tokens = config["added_tokens"]
        has_options = any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        has_wordlike_tokens = any(
            re.search(r"\s|^\w", token["content"]) for token in added_tokens
        )
        if (
            not pattern
            or has_options
            or has_wordlike_tokens
            or config["model"].get("dropout")
        ):
            raise ValueError(
                f"{path} is no byte-level tokenizer that treats each word by itself"
            )
        self.library = Tokenizer.from_str(config_json)
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self.cut_tables = _build_boundary_tables("".join(self.special_ids))
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._specials = re.compile(f"({special_pattern})")
        self._unusual = re.compile(f"{NON_LATIN_PATTERN}|{special_pattern}")
        self._latin_rule = re.compile(
            pattern.replace(r"\p{L}", LATIN_LETTERS).replace(r"\p{N}", "0-9")
        )
        self._one_word = re.compile(f" ?[{LATIN_LETTERS}]+")
        self.folds_case = pattern == DROP_SPACES_PATTERN
        self.alphabet = _byte_alphabet()

    def pre_tokens(self, text: str) -> list[str]:
        """Split text into special tokens and pre-tokens, encoded as they appear in the vocabulary."""
        if self._one_word.fullmatch(text):
            parts = [text.lstrip().lower() if self.folds_case else text]
        elif self._unusual.search(text):
            return list(self._split_by_library(text))
        else:
            parts = self._latin_rule.findall(text.lower() if self.folds_case else text)
        return [
            codecs.charmap_decode(part.encode(), "strict", self.alphabet)[0]
            for part in parts
        ]

    def _split_by_library(self, text: str) -> Iterator[str]:
        for part in self._specials.split(text):
            if part in self.special_ids:
                yield part
            else:
                normalized = (
                    self.library.normalizer.normalize_str(part)
                    if self.folds_case
                    else part
                )
                yield from (
                    pre_token
                    for pre_token, _ in self.library.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                )


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of consecutive texts.

    Text ``i`` consists of the ``distinct`` entries indexed by ``words[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.LargeStringArray
    words: np.ndarray
    bounds: np.ndarray


def _normalize_word_starts(data: np.ndarray, word_offsets: np.ndarray) -> None:
    """Normalize word starts in place to reduce the number of distinct words.

    Replaces a leading newline with a space, and lowercases an initial capital unless a combining accent may follow.
    """
    starts = word_offsets[:-1][np.diff(word_offsets) > 2]
    starts = starts[(data[starts] == ord(" ")) | (data[starts] == ord("\n"))]
    data[starts] = ord(" ")
    initials = data[starts + 1]
    data[
        starts[
            (initials >= ord("A")) & (initials <= ord("Z")) & (data[starts + 2] < 128)
        ]
        + 1
    ] += 32


def iter_word_batches(texts: pa.Array, tokenizer: BpeTokenizer) -> Iterator[WordBatch]:
    """Split non-null texts into batches of words that can be tokenized independently."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // SLAB_BYTES, prepend=-1))
    for start, end in pairwise([*batch_starts, len(texts)]):
        data = bytearray(data_buffer[offsets[start] : offsets[end]])
        left_flags, right_flags = (
            np.frombuffer(data.translate(table), np.uint8)
            for table in tokenizer.cut_tables
        )
        text_starts = offsets[start : end + 1] - offsets[start]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = left_flags[:-1] & right_flags[1:]
        is_boundary[text_starts] = True
        word_offsets = np.flatnonzero(is_boundary)
        if tokenizer.folds_case:
            _normalize_word_starts(np.frombuffer(data, np.uint8), word_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        yield WordBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, text_starts),
        )
