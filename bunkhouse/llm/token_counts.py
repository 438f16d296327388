"""Exact token counting that skips BPE merges for pre-tokens already known to encode as a single token."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from bunkhouse.llm.bpe import BpeTokenizer, iter_word_batches
from bunkhouse.llm.corpus import text_or_empty

# Maximum number of words whose token counts are cached. This bounds per-task memory.
WORD_CACHE_SIZE = 2**19


def find_single_token_strings(tokenizer: BpeTokenizer) -> frozenset[str]:
    """Return the strings that are verified to encode as exactly one token on their own.

    Vocabulary membership is not enough, since an entry may be unreachable by the merges, so each is tokenized once.
    """
    tokenize = tokenizer.library.model.tokenize
    vocab = tokenizer.library.get_vocab(with_added_tokens=False)
    return frozenset(entry for entry in vocab if len(tokenize(entry)) == 1).union(
        tokenizer.special_ids
    )


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``: the number of token ids that the ``tokenizers`` library produces for the full ``text``.

    No special tokens are added; one that appears literally in a text counts as one. Null and empty texts count as zero.
    Rows are counted independently, without a shuffle, so ids and duplicates do not matter. Other columns pass through.
    """
    tokenizer = BpeTokenizer(tokenizer_path)
    single_tokens = find_single_token_strings(tokenizer)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = tokenizer.library.model.tokenize

        @lru_cache(WORD_CACHE_SIZE)
        def count_word_tokens(word: str) -> int:
            return sum(
                [
                    1 if part in single_tokens else len(tokenize(part))
                    for part in tokenizer.pre_tokens(word)
                ]
            )

        for texts in batches:
            for batch in iter_word_batches(texts, tokenizer):
                counts = np.fromiter(
                    map(
                        count_word_tokens, batch.distinct.to_numpy(zero_copy_only=False)
                    ),
                    np.int64,
                )
                cumulative_counts = np.cumsum(counts[batch.words])
                yield pa.array(np.diff(np.append(0, cumulative_counts)[batch.bounds]))

    return docs.withColumn("n_tokens", count_tokens(text_or_empty()))
