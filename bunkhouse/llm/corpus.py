"""Document keys and annotation joins shared by the corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. The operators work on hashes and offsets, and join
their annotations to the texts last; most unannotated texts bypass that join. All operators handle edge cases alike:

- A null text is treated as empty.
- Documents are ordered by ascending id, nulls last. Rows with the same id tie: neither is earlier.
- Rows with the same id and text are treated as one document and all get the same result.
- Other columns pass through regardless of name, unless a result column with the same name replaces them.
- An empty corpus produces an empty result with the usual schema.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    struct,
    transform,
    xxhash64,
)

from bunkhouse.llm.bloom import split_by_bloom_filter

DOC_KEY = ("doc_rank", "text_hash")
NULL_ID_RANK = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def rank_to_doc_id(rank: Column) -> Column:
    return nullif(rank, lit(NULL_ID_RANK))


def document_key() -> dict[str, Column]:
    """Return the two non-null key columns that order and identify a document."""
    rank = coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK))
    return {"doc_rank": rank, "text_hash": xxhash64(text_or_empty())}


def keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``DOC_KEY`` columns, ``text`` with nulls replaced by empty strings, and any extra columns."""
    key_cols = (expr.alias(name) for name, expr in document_key().items())
    return docs.select(*key_cols, text_or_empty().alias("text"), *extra_cols)


def join_annotations(
    df: DataFrame, annotations: DataFrame, join_keys: dict[str, Column]
) -> tuple[DataFrame, str]:
    """Left join annotations as a nullable struct column, and return the result and that column's unique name.

    The keys are computed before the join so that text unused downstream is not shuffled just to be hashed.
    Annotations grow with the corpus, so they are never broadcast.
    """
    struct_col = f"finding_{uuid4().hex}"
    temp_keys = {f"{struct_col}_{key}": expr for key, expr in join_keys.items()}
    packed = annotations.select(
        *(col(key).alias(f"{struct_col}_{key}") for key in join_keys),
        struct("*").alias(struct_col),
    )
    return (
        df.withColumns(temp_keys)
        .join(packed.hint("merge"), list(temp_keys), "left")
        .drop(*temp_keys),
        struct_col,
    )


def _join_sparse_annotations(
    docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, str]:
    """Apply :func:`join_annotations` on the document key, shuffling only documents that pass a Bloom filter."""
    probe_col = f"probe_{uuid4().hex}"
    hashed = docs.withColumn(probe_col, xxhash64(document_key()["doc_rank"]))
    candidates, unmatched = split_by_bloom_filter(
        hashed, annotations.withColumn(probe_col, xxhash64("doc_rank")), probe_col
    )
    joined, struct_col = join_annotations(
        candidates.drop(probe_col), annotations, document_key()
    )
    return (
        joined.unionByName(unmatched.drop(probe_col), allowMissingColumns=True),
        struct_col,
    )


def with_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Set the columns that ``build_columns`` derives from each document's annotation, which is null if absent.

    ``annotations`` must be materialized and have at most one row per ``DOC_KEY``.
    """
    joined, struct_col = _join_sparse_annotations(docs, annotations)
    return joined.withColumns(build_columns(col(struct_col))).drop(struct_col)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``DOC_KEY`` is in ``rejected``, which must be materialized and have unique keys."""
    joined, struct_col = _join_sparse_annotations(docs, rejected.select(*DOC_KEY))
    return joined.filter(isnull(struct_col)).drop(struct_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark does not recompute it per element inside lambdas."""
    return transform(array(value), body)[0]
