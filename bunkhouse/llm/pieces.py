"""Tokenize documents and split them into pieces that fit in a training sequence."""

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from bunkhouse.llm.bpe import BpeTokenizer
from bunkhouse.llm.corpus import text_or_empty
from bunkhouse.llm.word_ids import ID_BYTES, MergeTable, encode_texts

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def _split_into_pieces(
    doc_id: int | None, token_ids: bytes, capacity: int
) -> Iterator[tuple]:
    for piece_index, start in enumerate(range(0, len(token_ids) // ID_BYTES, capacity)):
        piece_bytes = token_ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
        yield doc_id, piece_index, start, len(piece_bytes) // ID_BYTES, piece_bytes


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Encoding matches the ``tokenizers`` library. Returns ``doc_id``, the ``piece`` index, its ``start`` and ``length``
    in tokens, and its ``ids`` as little-endian uint32 values. Null or empty text yields one piece containing only
    ``end_id``. Rows are processed independently, even with null or duplicate ids. Other columns are ignored.
    """
    tokenizer = BpeTokenizer(tokenizer_path)
    merge_table = MergeTable(tokenizer)
    eos_bytes = struct.pack("<I", end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for encoded in encode_texts(batch["text"], tokenizer, merge_table):
                rows = [
                    row
                    for ids in encoded
                    for row in _split_into_pieces(
                        next(doc_ids), ids + eos_bytes, capacity
                    )
                ]
                yield pa.record_batch(list(zip(*rows)), schema=PIECE_SCHEMA)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(PIECE_SCHEMA))
