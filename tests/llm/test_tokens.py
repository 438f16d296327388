import json
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bunkhouse.llm import bpe, word_ids
from bunkhouse.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    token_counts,
    tokenizer_path,
)
from bunkhouse.llm.token_counts import find_single_token_strings, with_token_counts
from bunkhouse.llm.word_ids import MergeTable, encode_texts, encode_words
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    get_executed_plan,
    generate_text,
    read_rows,
)
from tests.tables import to_records, to_sorted_tuples

TEXT_FRAGMENTS = [
    *"    \n\n\t\r\x0b\x1c\x85\xa0\u2028\u3000\u180e\x00\u0301'.,!_-7²٣aZéÀßİſΣ中😀×",
    *[
        "the",
        "Word",
        "'s",
        "'LL",
        "2024",
        " J\u030c",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_per_word_tokenization_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(bpe, "SLAB_BYTES", 500)
    texts = generate_edge_case_texts(6000) + [
        f"a{char} {char}1{char}!{char} " for char in map(chr, range(0x250))
    ]
    tokenizer = bpe.BpeTokenizer(tokenizer_path(name))
    actual = []

    def encode_pre_token(pre_token: str) -> list[int]:
        special_ids = tokenizer.special_ids
        return (
            [special_ids[pre_token]]
            if pre_token in special_ids
            else [token.id for token in tokenizer.library.model.tokenize(pre_token)]
        )

    for batch in bpe.iter_word_batches(pa.array(["left out", *texts])[1:], tokenizer):
        words = batch.distinct.to_pylist()
        ids = [
            [
                token_id
                for pre_token in tokenizer.pre_tokens(word)
                for token_id in encode_pre_token(pre_token)
            ]
            for word in words
        ]
        actual += [
            [
                token_id
                for word_index in batch.words[start:end]
                for token_id in ids[word_index]
            ]
            for start, end in pairwise(batch.bounds)
        ]
    assert actual == reference_token_ids(name, texts)


def token_ids_for_words(path: str, words: list[str]) -> list[list[int]]:
    tokenizer = bpe.BpeTokenizer(path)
    encoded = encode_words(
        pa.array(words, pa.large_string()), tokenizer, MergeTable(tokenizer)
    )
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_vectorized_word_encoding_matches_reference(name):
    rng = Random(name)
    latin = "".join(map(chr, range(0x41, 0x180)))
    alphabets = ["a", "ab", "etaoinshr", "etaoinSHRéüßŁ", latin]
    words = [
        "".join(rng.choices(alphabet, k=size % 30))
        for alphabet in alphabets
        for size in range(900)
    ]
    words += [
        *latin,
        *(f" {word}" for word in words),
        "word\n",
        *generate_edge_case_texts(500),
    ]
    assert MergeTable(bpe.BpeTokenizer(tokenizer_path(name))).is_complete
    assert token_ids_for_words(tokenizer_path(name), words) == reference_token_ids(
        name, words
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_text_encoding_matches_reference_across_batch_boundaries(name, monkeypatch):
    monkeypatch.setattr(bpe, "SLAB_BYTES", 300)
    monkeypatch.setattr(word_ids, "WORDS_AT_ONCE", 7)
    tokenizer = bpe.BpeTokenizer(tokenizer_path(name))
    merge_table = MergeTable(tokenizer)
    for texts in (
        [],
        ["", ""],
        [" "],
        [*generate_edge_case_texts(3000), generate_text(1, 500), "x" * 5000, ""],
    ):
        batches = encode_texts(pa.array(texts, pa.string()), tokenizer, merge_table)
        assert [
            np.frombuffer(ids, "<u4").tolist() for batch in batches for ids in batch
        ] == reference_token_ids(name, texts)


def write_modified_tokenizer(output_dir: Path, **overrides) -> str:
    config = json.loads(
        Path(tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    (output_dir / "changed.json").write_text(
        json.dumps({**config, "added_tokens": [], **overrides})
    )
    return str(output_dir / "changed.json")


def test_vocab_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    model = {
        "type": "BPE",
        "vocab": vocab,
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    path = write_modified_tokenizer(tmp_path, model=model)
    assert find_single_token_strings(bpe.BpeTokenizer(path)) == {
        "a",
        "b",
        "c",
        "ab",
        "bc",
    }
    assert to_sorted_tuples(
        with_token_counts(make_corpus(spark, [(1, "abc"), (2, "ab")]), path), "n_tokens"
    ) == [(1,), (2,)]


def test_vocab_with_missing_bytes_falls_back_to_hf_tokenizer(tmp_path):
    model = {"type": "BPE", "vocab": {"a": 0, "b": 1, "ab": 2}, "merges": [["a", "b"]]}
    assert token_ids_for_words(
        write_modified_tokenizer(tmp_path, model=model), ["aba", "z", "bz"]
    ) == [[2, 0], [], [1]]


def test_rejects_unsupported_tokenizer(tmp_path):
    with pytest.raises(ValueError, match="no byte-level tokenizer"):
        bpe.BpeTokenizer(
            write_modified_tokenizer(tmp_path, normalizer={"type": "NFKC"})
        )


def test_counts_tokens_for_edge_case_rows(spark):
    texts = [
        None,
        "",
        "twice",
        "twice",
        generate_text(1, 30_000),
        "x" * 20_000,
        *generate_edge_case_texts(50),
    ]
    docs = make_corpus(
        spark, [(i % 3 or None, text) for i, text in enumerate(texts)], "n_tokens"
    )
    rows = to_records(with_token_counts(docs, tokenizer_path(COUNTING_TOKENIZER)))
    expected = reference_token_ids(COUNTING_TOKENIZER, [row["text"] for row in rows])
    assert len(rows) == len(texts) and [row["n_tokens"] for row in rows] == [
        len(ids) for ids in expected
    ]
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, None)]])
def test_corpus_without_text_has_zero_tokens(spark, rows):
    counts_df = with_token_counts(
        make_corpus(spark, rows), tokenizer_path(COUNTING_TOKENIZER)
    )
    assert to_sorted_tuples(counts_df, "n_tokens") == [(0,)] * len(rows)


def test_sample_token_counts_match_reference_without_shuffle(spark, small_dir):
    texts = [text for (text,) in read_rows(small_dir, "documents", "text")]
    expected_counts = map(len, reference_token_ids(COUNTING_TOKENIZER, texts))
    counts_df = token_counts(spark, small_dir)
    assert to_sorted_tuples(counts_df) == [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in enumerate(expected_counts)
    ]
    assert "Exchange" not in get_executed_plan(counts_df)
