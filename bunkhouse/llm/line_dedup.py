"""Line-level deduplication: remove blocks of lines that a document copied from earlier documents.

Each document is reduced to a signature of line hashes and sizes. A rare line pairs all documents that contain it. A
frequent line or signature pairs each document only with the earliest one containing it, so a large group of duplicates
forms a star graph rather than all pairs. Pairs are aligned by line hash. The shorter document of a pair is shuffled to
the longer one, which avoids replicating a long document for each of its pairs. Texts are shuffled only once, to apply
the edits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bunkhouse.llm.corpus import DOC_KEY, keyed_texts, with_annotations
from bunkhouse.llm.patience import IndexedLines, common_blocks
from bunkhouse.sources.scratch import materialize

BATCH_SIZE = 1000
# Each task aligns a document with about this many candidate lines, or its own line count if that is larger.
GUEST_LINES = 100_000
COPIED_LINES_SCHEMA = pa.schema(
    {
        "doc_rank": pa.int64(),
        "text_hash": pa.int64(),
        "earlier": pa.int64(),
        "places": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class OverlapRules:
    """Thresholds for pairing overlapping documents and removing duplicate blocks.

    Two documents overlap if they share a rare line, meaning one that occurs at most ``rare_copies`` times.

    A single frequent line, such as a common footer, is too weak a signal to pair documents, but many together are
    enough: a document overlaps one that is the first to contain ``bulk_bytes`` of its lines, or half of its bytes,
    regardless of line frequency. It also overlaps the first document with exactly the same lines, wherever each line
    first appeared. This covers duplicate groups of any size.

    An aligned block is removed if it has at least ``block_bytes`` or spans the whole document.
    """

    rare_copies: int = 10
    block_bytes: int = 48
    bulk_bytes: int = 256


def _line_signatures(docs: DataFrame) -> DataFrame:
    """Return one row per distinct document, with its number of ``lines`` and each line's ``hash`` and ``size``."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    lines = keyed_texts(docs).select(*DOC_KEY, trimmed.alias("lines"))
    hashes = transform("lines", lambda line: xxhash64(line))
    sizes = transform("lines", lambda line: octet_length(line))
    return lines.select(
        *DOC_KEY,
        size("lines").alias("lines"),
        hashes.alias("hash"),
        sizes.alias("size"),
    ).distinct()


def _find_overlapping_pairs(signatures: DataFrame, rules: OverlapRules) -> DataFrame:
    """Pair each document with the rank of every ``earlier`` document it should be aligned with."""
    with_doc_bytes = signatures.withColumn(
        "doc_bytes", expr("aggregate(size, 0L, (total, size) -> total + size)")
    )
    # Treat the whole signature as an extra line that only full duplicates share.
    entries = expr(
        "array_append(arrays_zip(hash, size), named_struct('hash', xxhash64(hash), 'size', int(doc_bytes)))"
    )
    lines = with_doc_bytes.select(
        *DOC_KEY, "lines", "doc_bytes", inline(entries)
    ).filter("size > 0")
    line_stats = lines.groupBy("hash").agg(
        F.min("doc_rank").alias("earlier"), count("*").alias("copies")
    )
    duplicate_lines = materialize(line_stats.filter("copies > 1"), "shared-lines")
    occurrences = materialize(lines.join(duplicate_lines, "hash"), "held-lines")
    rare_lines = occurrences.filter(col("copies") <= rules.rare_copies).select(
        *DOC_KEY, "lines", "hash"
    )
    rare_pairs = rare_lines.join(
        rare_lines.selectExpr("hash", "doc_rank AS earlier"), "hash"
    ).select(*DOC_KEY, "lines", "earlier")
    overlap_sizes = occurrences.groupBy(*DOC_KEY, "lines", "doc_bytes", "earlier").agg(
        F.sum("size").alias("shared")
    )
    is_bulk_overlap = col("shared") >= least(
        lit(rules.bulk_bytes), col("doc_bytes") / 2
    )
    bulk_pairs = overlap_sizes.filter(is_bulk_overlap).select(
        *DOC_KEY, "lines", "earlier"
    )
    return rare_pairs.union(bulk_pairs).filter("earlier < doc_rank").distinct()


def _build_alignment_groups(signatures: DataFrame, pairs: DataFrame) -> DataFrame:
    """Group the signature of each pair's longer document (the ``host``) with those of its shorter candidates.

    To limit skew, a host's candidates are salted into buckets (``portion``), and the host is replicated to each one.
    """
    document = struct("lines", *DOC_KEY)
    sources = signatures.select(
        col("doc_rank").alias("earlier"), document.alias("source")
    )
    pair_cols = greatest(document, "source").alias("host"), least(
        document, "source"
    ).alias("document")
    host_pairs = materialize(
        pairs.join(sources, "earlier").select(*pair_cols), "overlaps"
    )
    num_buckets = ceil(
        F.sum("document.lines") / greatest(F.max("host.lines"), lit(GUEST_LINES))
    )
    bucket_counts = materialize(
        host_pairs.groupBy("host").agg(num_buckets.alias("portions")), "hosts"
    )
    candidates = host_pairs.join(bucket_counts, "host").selectExpr(
        "host", "document", "pmod(xxhash64(document), portions) AS portion"
    )
    hosts = bucket_counts.selectExpr(
        "host", "host AS document", "explode(sequence(0, portions - 1)) AS portion"
    )
    return candidates.union(hosts).join(
        signatures.select(document.alias("document"), *DOC_KEY, "hash", "size"),
        "document",
    )


def _find_copied_lines(
    host: dict, candidates: Iterable[dict], block_bytes: int
) -> Iterator[dict]:
    """For each pair with large enough common blocks, yield their line indices (``places``) in the later document."""
    host_index = IndexedLines(host["hash"])
    host_bytes = sum(host["size"])
    for candidate in candidates:
        host_lines = host_index.excerpt(candidate["hash"])
        candidate_lines = list(enumerate(candidate["hash"]))
        if host["doc_rank"] < candidate["doc_rank"]:
            earlier, later, later_bytes, blocks = (
                host,
                candidate,
                sum(candidate["size"]),
                common_blocks(host_lines, candidate_lines),
            )
        else:
            earlier, later, later_bytes, blocks = (
                candidate,
                host,
                host_bytes,
                common_blocks(candidate_lines, host_lines),
            )
        sizes, min_bytes = later["size"], min(block_bytes, later_bytes)
        if indices := [
            index
            for block in blocks
            if sum(sizes[i] for i in block) >= min_bytes
            for index in block
        ]:
            yield {
                **{name: later[name] for name in DOC_KEY},
                "earlier": earlier["doc_rank"],
                "places": indices,
            }


def _align_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Align each host with one bucket of candidates at a time. Rows must be sorted by group, with the host first."""
    chunks = (
        batch.slice(offset, BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), BATCH_SIZE)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    groups = groupby(rows, lambda row: (row["host"], row["portion"]))
    matches = (
        match
        for _, group in groups
        for match in _find_copied_lines(next(group), group, block_bytes)
    )
    while output_rows := list(islice(matches, BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(output_rows, COPIED_LINES_SCHEMA)


def _build_removal_masks(copied_lines: DataFrame) -> DataFrame:
    """Return each document's ``copied_from`` ids and an ``is_copied`` mask that ends at its last copied line."""
    matches = copied_lines.select(*DOC_KEY, "earlier", explode("places").alias("place"))
    lines = matches.groupBy(*DOC_KEY, "place").agg(F.min("earlier").alias("earlier"))
    by_document = lines.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("place")).alias("places"),
        sort_array(collect_set("earlier")).alias("copied_from"),
    )
    gap_expr = "array_repeat(false, place - coalesce(get(places, nth - 1), -1) - 1)"
    mask_expr = (
        f"flatten(transform(places, (place, nth) -> concat({gap_expr}, array(true))))"
    )
    return by_document.selectExpr(*DOC_KEY, f"{mask_expr} AS is_copied", "copied_from")


def remove_copied_lines(
    docs: DataFrame, rules: OverlapRules = OverlapRules(), report: bool = True
) -> DataFrame:
    """Remove the blocks of lines in each ``text`` that align with an earlier, overlapping document.

    With ``report``, also add the ``removed_lines`` count and the ``copied_from`` ids, using the earliest aligned
    document for each line. Comparison ignores leading and trailing whitespace, and the earliest document containing a
    line always keeps it. No rows are dropped: a full duplicate gets an empty text, and a null text stays null. See
    :mod:`bunkhouse.llm.corpus` for other edge cases.
    """
    signatures = materialize(_line_signatures(docs), "outlines")
    groups = _build_alignment_groups(
        signatures, _find_overlapping_pairs(signatures, rules)
    ).repartition("host", "portion")
    sorted_groups = groups.sortWithinPartitions(
        "host", "portion", expr("document != host")
    ).drop("document")
    copied_lines = sorted_groups.mapInArrow(
        partial(_align_batches, block_bytes=rules.block_bytes),
        from_arrow_schema(COPIED_LINES_SCHEMA),
    )

    def null_if_copied(line: Column, is_copied: Column) -> Column:
        return when(~is_copied.eqNullSafe(True), line)

    def build_columns(edit: Column) -> dict[str, Column]:
        masked_lines = zip_with(split("text", "\n"), edit["is_copied"], null_if_copied)
        text = when(edit.isNull(), col("text")).otherwise(
            array_join(masked_lines, "\n")
        )
        num_removed = size(array_remove(coalesce(edit["is_copied"], array()), False))
        source_ids = coalesce(edit["copied_from"], array())
        return (
            {"text": text, "removed_lines": num_removed, "copied_from": source_ids}
            if report
            else {"text": text}
        )

    return with_annotations(
        docs,
        materialize(_build_removal_masks(copied_lines), "line-edits"),
        build_columns,
    )
