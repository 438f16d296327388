"""Jobs that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic)
and ``pages`` (page_id, url), each stored as ``<name>.parquet``. Tokenizer files are looked up in ``$TOKENIZER_DIR``.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from bunkhouse.llm.corpus import text_or_empty
from bunkhouse.llm.decontamination import with_leaks
from bunkhouse.llm.line_dedup import remove_copied_lines
from bunkhouse.llm.packing import pack
from bunkhouse.llm.passages import remove_repeated_passages
from bunkhouse.llm.pieces import tokenize_into_pieces
from bunkhouse.llm.secret_scan import BASE_DETECTORS, with_secrets
from bunkhouse.llm.simhash import near_duplicate_groups
from bunkhouse.llm.token_counts import with_token_counts
from bunkhouse.llm.toxicity import ToxicityModel, train_on_flags, with_toxicity
from bunkhouse.llm.url_filter import ALLOW, BLOCK, with_url_verdicts
from bunkhouse.operators.rows import create_small_dataframe

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say for every document whether it holds a benchmark item, as written or with other parameters, and which."""
    annotated = with_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    coverage = coalesce(array_max("leaks.coverage"), lit(0.0))
    return annotated.select(
        "doc_id", "contaminated", coverage.alias("coverage"), "leaks"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id among its near duplicates."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed ``max_tokens``."""
    docs = read_table(spark, data_dir, "documents")
    return with_token_counts(
        docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return train_on_flags(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict toxicity and expected severity (0 to 3) for every document."""
    scored = with_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", "toxic", "toxic_probability", "expected_severity")


def texts_without_copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each text shares with an earlier, overlapping document."""
    deduplicated = remove_copied_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_lines", "copied_from")


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each text and report the removed spans."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_chars", "removed_spans")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count secrets per document, treating each document as a repository and its source as the owner."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_secrets(
        read_table(spark, data_dir, "documents"), owner="source", repository="doc_id"
    ).select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_secrets("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
        array_join("secrets.verdict", ",").alias("verdicts"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    rule_table = create_small_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    annotated = with_url_verdicts(read_table(spark, data_dir, "pages"), rule_table)
    return annotated.select("page_id", "host", "path", "rule", "verdict")


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return sequence_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)
