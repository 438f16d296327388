"""Vectorized encoding of words to token ids. Most distinct words are rare, so caching them would save little."""

import json
import struct
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from bunkhouse.llm.bpe import LATIN_LETTERS, BpeTokenizer, iter_word_batches

ID_BYTES = 4
# Matching words are a single pre-token and short enough for vectorized merging. All others fall back to the library.
PLAIN_WORD_PATTERN = f"^ ?[{LATIN_LETTERS}]{{1,24}}$"
# Number of batches that share a word dictionary, and number of words per merge matrix. These bound per-task memory.
BATCHES_PER_ENCODE = 8
WORDS_AT_ONCE = 2**14


class MergeTable:
    """A tokenizer's BPE merges as arrays: the token id ``pairs`` in rank order and the ``merged`` id of each.

    ``is_complete`` is true if the table alone determines a word's ids, which requires a token for every byte.
    """

    def __init__(self, tokenizer: BpeTokenizer):
        model = json.loads(tokenizer.library.to_str())["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.inner_bytes = np.array(
            [vocab.get(char, -1) for char in tokenizer.alphabet]
        )
        self.last_bytes = np.array(
            [vocab.get(char + suffix, -1) for char in tokenizer.alphabet]
        )
        self.size = max(vocab.values()) + 1
        self.pairs = pd.Index(
            [vocab[left] * self.size + vocab[right] for left, right in model["merges"]],
            np.int64,
        )
        self.merged = np.array(
            [vocab.get(left + right, -1) for left, right in model["merges"]], np.int64
        )
        has_unsupported_options = (
            model["continuing_subword_prefix"] or model["ignore_merges"]
        )
        has_all_bytes = min(self.inner_bytes.min(), self.last_bytes.min()) >= 0
        self.is_complete = bool(
            has_all_bytes and self.pairs.is_unique and not has_unsupported_options
        )

    def _merge_once(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-rank pair in each row. Return a mask of the rows that merged, and those rows."""
        num_rows, width = tokens.shape
        pairs = tokens[:, :-1] * self.size + tokens[:, 1:]
        ranks = np.full((num_rows, width), -1)
        ranks[:, :-1] = self.pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
        # A pair with no merge rule has rank -1, which becomes the maximum value when viewed as unsigned.
        position = ranks.view(np.uint64).argmin(axis=1)
        best_rank = ranks[np.arange(num_rows), position]
        has_merge = best_rank >= 0
        tokens = tokens[has_merge]
        position = position[has_merge]
        tokens[np.arange(len(position)), position] = self.merged[best_rank[has_merge]]
        return has_merge, np.where(
            np.arange(width - 1) <= position[:, None], tokens[:, :-1], tokens[:, 1:]
        )

    def encode(self, pre_tokens: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Encode pre-tokens as rows of a matrix that shrinks one column per merge, adding shorter ones as they fit."""
        _, offset_buffer, data_buffer = pre_tokens.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(pre_tokens) + 1, 8 * pre_tokens.offset
        )
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        starts = offsets - offsets[0]
        sizes = np.diff(offsets)
        ids = np.full(len(data), -1, "<i4")
        counts = np.zeros(len(starts), np.int64)
        rows = np.empty(0, np.int64)
        tokens = np.empty((0, sizes.max(initial=0)), np.int64)
        for width in range(tokens.shape[1], 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            raw_bytes = data[starts[new_rows, None] + np.arange(width)]
            byte_tokens = np.hstack(
                [
                    self.inner_bytes[raw_bytes[:, :-1]],
                    self.last_bytes[raw_bytes[:, -1:]],
                ]
            )
            rows = np.append(rows, new_rows)
            tokens = np.vstack([tokens, byte_tokens])
            has_merge, merged_tokens = self._merge_once(tokens)
            finished_rows = rows[~has_merge]
            ids[starts[finished_rows, None] + np.arange(width)] = tokens[~has_merge]
            counts[finished_rows + 1] = width
            rows, tokens = rows[has_merge], merged_tokens
        buffers = [
            None,
            pa.py_buffer(np.cumsum(counts) * ID_BYTES),
            pa.py_buffer(ids[ids >= 0]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(pre_tokens), buffers)


def encode_words(
    words: pa.LargeStringArray, tokenizer: BpeTokenizer, table: MergeTable
) -> pa.LargeBinaryArray:
    """Return the token ids of each word, packed as little-endian unsigned 32-bit integers."""
    tokenize = tokenizer.library.model.tokenize
    special_ids = tokenizer.special_ids

    def encode_with_library(word: str) -> bytes:
        ids = []
        for part in tokenizer.pre_tokens(word):
            ids += (
                [special_ids[part]]
                if part in special_ids
                else [token.id for token in tokenize(part)]
            )
        return struct.pack(f"<{len(ids)}I", *ids)

    is_plain = (
        pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        & table.is_complete
    )
    plain_words, fallback_words = words.filter(is_plain), words.filter(
        ~is_plain
    ).to_numpy(zero_copy_only=False)
    if tokenizer.folds_case:
        plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))
    chunks = [
        pa.array(list(map(encode_with_library, fallback_words)), pa.large_binary())
    ]
    chunks += [
        table.encode(plain_words.slice(i, WORDS_AT_ONCE))
        for i in range(0, len(plain_words), WORDS_AT_ONCE)
    ]
    indices = (
        np.where(
            is_plain, len(fallback_words) + np.cumsum(is_plain), np.cumsum(~is_plain)
        )
        - 1
    )
    return pa.concat_arrays(chunks).take(indices)


def encode_texts(
    texts: pa.Array, tokenizer: BpeTokenizer, table: MergeTable
) -> Iterator[list[bytes]]:
    """Yield the token ids of each non-null text in batches. Each distinct word is encoded once per group of batches."""
    word_batches = iter_word_batches(texts, tokenizer)
    while group := list(islice(word_batches, BATCHES_PER_ENCODE)):
        dict_encoded = pa.concat_arrays(
            [batch.distinct for batch in group]
        ).dictionary_encode()
        ids = encode_words(dict_encoded.dictionary, tokenizer, table)
        indices = dict_encoded.indices.to_numpy()
        for batch in group:
            encoded_words = ids.take(indices[batch.words])
            indices = indices[len(batch.distinct) :]
            _, offsets, data = encoded_words.buffers()
            text_offsets = np.frombuffer(offsets, np.int64, len(encoded_words) + 1)[
                batch.bounds
            ].tolist()
            yield [
                data[start:stop].to_pybytes() for start, stop in pairwise(text_offsets)
            ]
