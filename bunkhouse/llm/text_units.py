"""Tokenize and normalize a batch of texts once, then slice the words into units and context windows (margins).

A word is a run of letters, marks and digits. Normalized words are lowercased and end in one space, so any span of
words is a slice of a single buffer. Offsets and sizes are measured in code points of the original text.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from bunkhouse.llm.corpus import DOC_KEY

# Approximate number of bytes of text tokenized at a time. This bounds per-task memory.
SLAB_BYTES = 2**18
# These trailing characters are attached to the preceding word.
SENTENCE_END_CHARS = ".!?。 \t\n\v\f\r"

UNIT_SCHEMA = (
    "doc_rank long, text_hash long, kind int, place int, size int, normal string, signs string, words int, "
    "left_words int, left_word string, right_words int, right_word string"
)
CONTEXT_SCHEMA = "doc_rank long, text_hash long, place long, seam long, margin string, reaches array<int>"


def _is_letter(code_points: np.ndarray) -> np.ndarray:
    lookup = np.bincount(code_points).astype(bool)
    lookup[lookup] = [
        unicodedata.category(chr(code))[0] in "LMN"
        for code in np.flatnonzero(lookup).tolist()
    ]
    return lookup.take(code_points)


def _sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def _to_string_array(data: pa.Buffer, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), data
    )


class _TextBatch:
    """A batch of concatenated keyed texts, with their normalized ``words`` and each word's start and end offsets."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.texts = [
            text.decode(errors="replace")
            for text in rows["text"].cast(pa.large_binary()).to_pylist()
        ]
        self.text_starts = _sizes_to_offsets([len(text) + 1 for text in self.texts])
        self.codes = np.frombuffer(
            "\0".join([*self.texts, ""]).encode("utf-32-le"), "<u4"
        )
        keep_mask = _is_letter(self.codes)
        self.word_starts, self.word_ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        delimited = self.codes.copy()
        delimited[self.word_ends], keep_mask[self.word_ends] = ord(" "), True
        self.normal = pa.py_buffer(
            delimited[keep_mask].tobytes().decode("utf-32-le").lower().encode()
        )
        self.word_bounds = np.append(
            0, np.flatnonzero(np.frombuffer(self.normal, np.uint8) == ord(" ")) + 1
        )
        self.words = _to_string_array(self.normal, self.word_bounds)

    def _keyed(
        self, row_idx: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {name: self.rows[name].take(row_idx) for name in DOC_KEY} | columns
        )

    def units(self, kind: int, pattern: str) -> pa.RecordBatch:
        matches_by_text = list(map(re.compile(pattern, re.ASCII).findall, self.texts))
        raw_units = list(chain.from_iterable(matches_by_text))
        row_idx = np.repeat(
            np.arange(len(matches_by_text)), list(map(len, matches_by_text))
        )
        size = np.fromiter(map(len, raw_units), np.int32, len(raw_units))
        start = _sizes_to_offsets(size)[:-1] + row_idx
        text_offset = (start - self.text_starts[row_idx]).astype(np.int32)
        first_word_idx = np.append(
            np.searchsorted(self.word_starts, start), len(self.words)
        )
        num_words = np.diff(first_word_idx).astype(np.int32)
        num_left = np.roll(num_words, 1) * (text_offset > 0)
        num_right = np.roll(num_words * (text_offset > 0), -1)
        return self._keyed(
            row_idx,
            kind=np.full(len(row_idx), kind, np.int32),
            place=text_offset,
            size=size,
            normal=_to_string_array(self.normal, self.word_bounds[first_word_idx]),
            signs=pa.array(raw_units, pa.string(), mask=num_words > 0),
            words=num_words,
            left_words=num_left,
            left_word=self.words.take(
                pa.array(first_word_idx[:-1] - 1, mask=num_left == 0)
            ),
            right_words=num_right,
            right_word=self.words.take(
                pa.array(first_word_idx[1:], mask=num_right == 0)
            ),
        )

    def margins(self) -> pa.RecordBatch:
        edges = self.rows["edges"]
        row_idx = np.repeat(np.arange(len(edges)), edges.value_lengths())
        position, boundary_key, count = (
            edges.flatten().field(name).to_numpy()
            for name in ("place", "seam", "words")
        )
        start = self.text_starts[row_idx] + position // 2
        offsets = _sizes_to_offsets(count)
        edge_idx = np.repeat(np.arange(len(row_idx)), count)
        distance = np.arange(len(edge_idx)) - offsets[edge_idx]
        is_after = (position % 2 == 1)[edge_idx]
        word_idx = np.searchsorted(self.word_starts, start)[edge_idx] + np.where(
            is_after, distance, -1 - distance
        )
        stops = np.flatnonzero(
            np.all([self.codes != ord(char) for char in SENTENCE_END_CHARS], axis=0)
        )
        end = np.where(
            is_after,
            stops[np.searchsorted(stops, self.word_ends[word_idx])],
            self.word_starts[word_idx],
        )
        context = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.words.take(word_idx)), ""
        )
        extension_lengths = pa.ListArray.from_arrays(
            offsets, np.abs(end - start[edge_idx]).astype(np.int32)
        )
        return self._keyed(
            row_idx,
            place=position,
            seam=boundary_key,
            margin=context,
            reaches=extension_lengths,
        )


def _iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TextBatch]:
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLAB_BYTES
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield _TextBatch(batch.slice(start, stop - start))


def unit_rows(
    patterns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``UNIT_SCHEMA`` batches with one row per match. Each pattern's matches must cover the entire ``text``.

    ``kind`` is the pattern's index and ``place`` is the unit's start offset. ``normal`` holds its normalized words; if
    there are none, ``signs`` holds its raw text. Rows also carry the word count and nearest word of each adjacent unit.
    """
    for text_batch in _iter_text_batches(batches):
        for kind, pattern in enumerate(patterns):
            yield text_batch.units(kind, pattern)


def margin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``CONTEXT_SCHEMA`` batches with the context words at each of a ``text``'s ``edges``, nearest first.

    An edge's ``words`` is the window size. A ``place`` of 2n reads backward from offset n, and 2n + 1 reads forward.
    ``reaches`` holds the number of code points a removed span gains when extended through each context word.
    """
    for text_batch in _iter_text_batches(batches):
        yield text_batch.margins()


def prefix_digests(seams: pa.Array, margins: pa.Array) -> pa.Array:
    """Compute a chained hash of every word-level prefix of each context, seeded with its boundary key in ``seams``."""
    digests, offsets = [], [0]
    for digest, context in zip(
        seams.view(pa.uint64()).to_pylist(), margins.cast(pa.large_binary()).to_pylist()
    ):
        digests += [digest := xxh64_intdigest(word, digest) for word in context.split()]
        offsets.append(len(digests))
    return pa.ListArray.from_arrays(
        offsets, np.array(digests, np.uint64).view(np.int64)
    )
