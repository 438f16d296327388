"""Passage-level deduplication by hashing text units.

Units are normalized and grouped by digest across the corpus, and the first occurrence of each is kept. Runs of later
occurrences are removed and reported by their offsets in the original text. Passages rarely align with sentence
boundaries, so sentence runs are extended to include adjacent words that appeared earlier in the same context.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    lag,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bunkhouse.llm.corpus import DOC_KEY, rank_to_doc_id, keyed_texts, with_annotations
from bunkhouse.llm.text_units import (
    CONTEXT_SCHEMA,
    UNIT_SCHEMA,
    margin_rows,
    prefix_digests,
    unit_rows,
)
from bunkhouse.operators.bloom import split_by_keys
from bunkhouse.sources.scratch import materialize_compact

# Each pattern's matches, including trailing whitespace, cover the entire text.
UNIT_PATTERNS = {
    "document": r"(?s).+",
    "paragraph": r"(?s).+?(?:\n[ \t\r]*\n\s*|(?!.))",
    "line": r"[^\n]+\n*|\n+",
    "sentence": r"[^.!?。\n]+[.!?。\s]*|[.!?。\s]+",
}
WORD_CODES = 4096
NEAREST_WORDS = 2
SPAN_TYPE = "struct<start: long, end: long, kept_in: long, longest: long>"
SPAN_ARRAY_TYPE = f"array<{SPAN_TYPE}>"


def _compute_unit_digests(docs: DataFrame, kinds: list[str]) -> DataFrame:
    """Compute each unit's ``kind``, offset (``place``), ``size``, ``digest`` and word count (``words``) in one pass.

    Sentences also get ``left`` and ``right`` sketches of the adjacent sentences: the word count times ``WORD_CODES``,
    plus a hash bucket of the nearest word. For other units with no words, the symbols count as a single word.
    """
    units = keyed_texts(docs).mapInArrow(
        partial(unit_rows, [UNIT_PATTERNS[kind] for kind in kinds]), UNIT_SCHEMA
    )
    is_sentence = (
        col("kind") == kinds.index("sentence") if "sentence" in kinds else lit(False)
    )

    def build_sketch(side: str) -> Column:
        word_code = pmod(F.hash(f"{side}_word"), WORD_CODES)
        return when(
            is_sentence, col(f"{side}_words").cast("long") * WORD_CODES + word_code
        ).alias(side)

    symbols = when(~is_sentence, regexp_replace("signs", r"\s+", ""))
    digest = xxhash64("kind", coalesce(symbols, "normal")).alias("digest")
    word_count = when(symbols != "", 1).otherwise(col("words")).alias("words")
    return units.select(
        *DOC_KEY,
        "kind",
        "place",
        "size",
        digest,
        word_count,
        build_sketch("left"),
        build_sketch("right"),
    )


def _boundary_hashes() -> Column:
    """Hash a sentence with its preceding word and with its following word. Contexts can match only if these hashes do.

    The hash is null for a side with no words.
    """

    def hash_boundary(side: str) -> Column:
        return when(
            col(side) >= WORD_CODES,
            xxhash64("digest", lit(side), col(side) % WORD_CODES),
        )

    return array(hash_boundary("left"), hash_boundary("right"))


def _prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Bloom-filter rows by the materialized ``keys`` without a shuffle. The result may include false positives."""
    return split_by_keys(df, keys, keys.count())[0]


def _find_duplicate_occurrences(
    digests: DataFrame, filter_keys: DataFrame | None = None
) -> DataFrame:
    """Return the materialized rows with a duplicate digest, adding the rank of its ``earliest`` document.

    If ``filter_keys`` is given, rows that do not match it are still counted but may be omitted from the result.
    """
    digest_stats = digests.groupBy("digest", "words").agg(
        F.min("doc_rank").alias("earliest"), count("*").alias("copies")
    )
    duplicates = materialize_compact(
        digest_stats.filter("copies > 1").drop("copies"), "repeated-digests"
    )
    candidates = _prefilter_by_keys(
        digests if filter_keys is None else _prefilter_by_keys(digests, filter_keys),
        duplicates.select("digest"),
    )
    return materialize_compact(
        candidates.join(duplicates, ["digest", "words"]), "occurrences"
    )


def _exclude_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Drop the first occurrence of each digest. Offsets only need to be compared within the earliest document."""
    first_offset = F.min("place").over(Window.partitionBy(*DOC_KEY, "digest"))
    earliest_doc_rows = occurrences.filter("doc_rank = earliest").withColumn(
        "first_place", first_offset
    )
    return occurrences.filter("doc_rank > earliest").union(
        earliest_doc_rows.filter("place > first_place").drop("first_place")
    )


def _find_duplicate_runs(occurrences: DataFrame) -> DataFrame:
    """Group consecutive duplicate units of the same ``kind`` into runs with ``start`` and exclusive ``end`` offsets.

    Sentence runs also get ``opening`` and ``closing`` boundary hashes and ``beside``, the adjacent sentences' word count.
    """
    window = Window.partitionBy(*DOC_KEY, "kind").orderBy("place")
    end = col("place") + col("size")
    # Deduplicate by offset: a document that appears in multiple rows emits each unit once per row.
    deduplicated = (
        _exclude_first_occurrences(occurrences)
        .withColumn("previous", lag("place", 1, -1).over(window))
        .filter("place > previous")
    )
    run_id = end - F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0))
    grouped = deduplicated.withColumn("run", run_id).groupBy(*DOC_KEY, "kind", "run")
    return grouped.agg(
        F.min("place").alias("start"),
        F.max(end).alias("end"),
        rank_to_doc_id(
            expr("max_by(earliest, shiftleft(bigint(words), 32) - place)")
        ).alias("kept_in"),
        F.max("words").alias("longest"),
        F.sum("words").alias("words"),
        min_by(_boundary_hashes()[0], "place").alias("opening"),
        max_by(_boundary_hashes()[1], "place").alias("closing"),
        expr(
            f"min_by(`left`, place) DIV {WORD_CODES} + max_by(`right`, place) DIV {WORD_CODES} AS beside"
        ),
    ).filter("words > 0")


def _find_candidate_boundaries(
    occurrences: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Return the run ``endpoints`` whose boundary hash (``seam``) may have occurred earlier, plus those occurrences.

    ``words`` is the context word count. ``place`` is 2n for a sentence starting at offset n, 2n + 1 for one ending there.
    """
    exploded = occurrences.select(
        "*", posexplode(_boundary_hashes()).alias("side", "seam")
    ).dropna(subset="seam")
    position_sql = "2 * bigint(place + side * size) + side"
    word_count_sql = f"IF(side = 0, `left`, `right`) DIV {WORD_CODES}"
    boundaries = exploded.selectExpr(
        *DOC_KEY, "seam", f"{position_sql} AS place", f"{word_count_sql} AS words"
    )
    candidates = materialize_compact(
        _prefilter_by_keys(boundaries, endpoints.select("seam")), "run-edges"
    )

    combined = candidates.selectExpr("doc_rank", "seam", "false AS is_end").union(
        endpoints.withColumn("is_end", lit(True))
    )
    doc_stats = combined.groupBy("seam", "doc_rank").agg(
        expr("any(is_end) AS has_end"), expr("count_if(!is_end) AS n")
    )
    hash_stats = doc_stats.groupBy("seam").agg(
        F.min("doc_rank").alias("earliest"),
        expr("max(IF(has_end, doc_rank, NULL)) AS last_end"),
        expr("any(has_end AND n > 1) AS is_repeated_at_home"),
    )
    duplicates = hash_stats.filter("last_end > earliest OR is_repeated_at_home").select(
        "seam", "last_end"
    )
    duplicates = materialize_compact(duplicates, "repeated-seams")
    return (
        _prefilter_by_keys(candidates, duplicates.select("seam"))
        .join(duplicates, "seam")
        .filter("doc_rank <= last_end")
    )


def _extract_boundary_context(docs: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Extract each boundary's context words (``margin``), nearest first, and their extent from it (``reaches``)."""
    doc_boundaries = boundaries.groupBy(*DOC_KEY).agg(
        collect_set(struct("place", "seam", "words")).alias("edges")
    )
    doc_boundaries = materialize_compact(doc_boundaries, "document-edges")
    texts = _prefilter_by_keys(
        keyed_texts(docs), doc_boundaries.select("doc_rank")
    ).join(doc_boundaries.hint("merge"), list(DOC_KEY))
    return materialize_compact(texts.mapInArrow(margin_rows, CONTEXT_SCHEMA), "margins")


def _count_repeated_words(contexts: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Find the longest prefix, if any, that each endpoint's context shares with an earlier one with the same ``seam``.

    Returns the prefix's word count (``words``) and extent (``reach``). Most contexts are exact duplicates or diverge
    from all others within the first ``NEAREST_WORDS`` words, so only the rest are exploded to one row per word.
    """
    key_cols = [*DOC_KEY, "place"]
    max_aggs = (F.max("words").alias("words"), F.max("reach").alias("reach"))
    # Look up all contexts with the same boundary hash and document together, since their offsets determine their order.
    lookup_key = F.hash("doc_rank", "seam").alias("lookup")

    def hash_prefix(num_words: str | int) -> Column:
        return expr(f"xxhash64(seam, substring_index(margin, ' ', {num_words}))")

    def find_duplicate_prefixes(prefixes: DataFrame, label: str) -> DataFrame:
        materialized = materialize_compact(
            prefixes.select(*key_cols, lookup_key, "digest", "words", "reach"), label
        )
        return _exclude_first_occurrences(
            _find_duplicate_occurrences(materialized, endpoints.select(lookup_key))
        )

    with_size = contexts.withColumn("size", size("reaches"))
    prefix_lengths = expr(
        f"explode(array_union(sequence(1, least(size, {NEAREST_WORDS})), array(size))) AS words"
    )
    coarse_prefixes = with_size.select("*", prefix_lengths).withColumns(
        {"digest": hash_prefix("words"), "reach": expr("reaches[words - 1]")}
    )
    grouped = find_duplicate_prefixes(coarse_prefixes, "margin-outlines").groupBy(
        *key_cols
    )
    coarse_matches = materialize_compact(
        grouped.agg(*max_aggs, max_by("digest", "words").alias("digest")),
        "matched-outlines",
    )

    long_contexts = with_size.filter(col("size") > NEAREST_WORDS).withColumn(
        "digest", hash_prefix(NEAREST_WORDS)
    )
    unresolved = _prefilter_by_keys(
        long_contexts,
        coarse_matches.filter(col("words") == NEAREST_WORDS).select("digest"),
    )
    unresolved = unresolved.withColumn("digest", hash_prefix("size"))
    # Exact duplicates are already resolved and add no matches for other contexts, since the original precedes them.
    originals = materialize_compact(
        unresolved.groupBy("digest").agg(F.min("doc_rank").alias("doc_rank")),
        "originals",
    )
    prefix_structs = arrays_zip(
        arrow_udf(prefix_digests, "array<long>")("seam", "margin").alias("digest"),
        "reaches",
    )
    exploded = _prefilter_by_keys(unresolved, originals).select(
        *key_cols, "seam", posexplode(prefix_structs).alias("nth", "step")
    )
    prefixes = exploded.selectExpr(
        *key_cols, "seam", "step.digest", "nth + 1 AS words", "step.reaches AS reach"
    )
    longer_matches = find_duplicate_prefixes(
        prefixes.filter(col("words") > NEAREST_WORDS), "margin-starts"
    )
    return (
        coarse_matches.union(longer_matches.select(*coarse_matches.columns))
        .groupBy(*key_cols)
        .agg(*max_aggs)
    )


def _extend_runs(
    docs: DataFrame, occurrences: DataFrame, runs: DataFrame, min_words: int
) -> DataFrame:
    """Extend sentence runs with the duplicate words on either side, and keep those that reach ``min_words``."""
    # Prune runs that would be too short even if every word of the adjacent sentences matched.
    runs = runs.filter(col("words") + col("beside") >= min_words)
    endpoints = runs.select(
        "doc_rank", explode(array("opening", "closing")).alias("seam")
    ).dropna(subset="seam")
    extensions = materialize_compact(
        _count_repeated_words(
            _extract_boundary_context(
                docs, _find_candidate_boundaries(occurrences, endpoints)
            ),
            endpoints,
        ),
        "run-margins",
    )
    left = extensions.filter("place % 2 = 0").selectExpr(
        *DOC_KEY, "place DIV 2 AS start", "words AS before", "reach AS back"
    )
    right = extensions.filter("place % 2 = 1").selectExpr(
        *DOC_KEY, "place DIV 2 AS end", "words AS after", "reach AS ahead"
    )
    joined = runs.join(left, [*DOC_KEY, "start"], "left").join(
        right, [*DOC_KEY, "end"], "left"
    )
    long_runs = joined.fillna(0, ["before", "after", "back", "ahead"]).filter(
        expr("before + words + after") >= min_words
    )
    return long_runs.withColumns(
        {"start": col("start") - col("back"), "end": col("end") + col("ahead")}
    )


def _merge_spans(spans: Column) -> Column:
    def merge_or_append(acc: Column, span: Column) -> Column:
        last = get(acc, size(acc) - 1)
        primary = when(span["longest"] > last["longest"], span).otherwise(last)
        combined = primary.withField("start", last["start"]).withField(
            "end", greatest(last["end"], span["end"])
        )
        updated = concat(F.slice(acc, 1, size(acc) - 1), array(combined))
        return when(span["start"] <= last["end"], updated).otherwise(
            concat(acc, array(span))
        )

    merged = aggregate(
        sort_array(spans), array().cast(SPAN_ARRAY_TYPE), merge_or_append
    )
    return transform(merged, lambda span: span.dropFields("longest"))


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: text.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    return when(size(spans) == 0, text).otherwise(array_join(segments, ""))


def remove_repeated_passages(
    docs: DataFrame, unit: str = "sentence", min_words: int = 20
) -> DataFrame:
    """Remove duplicate units from each ``text``, keeping the first occurrence in the corpus.

    ``unit`` is "document", "paragraph", "line" or "sentence". Sentence mode splits lines at sentence boundaries, so it
    also detects passages pasted mid-line. Duplicate documents are always removed. Duplicate paragraphs or lines are
    removed regardless of length, and sentence mode also removes duplicate lines. ``min_words`` applies only to sentence
    runs. Each such run is first extended on both sides with words from the adjacent sentence that appeared next to the
    same boundary in any earlier occurrence.

    Matching ignores case, punctuation and whitespace, but a line, paragraph or document with no words is compared by
    its symbols. Occurrences are ordered by id and then by offset, so duplicates within one document are also removed.

    Adds ``removed_chars`` and ``removed_spans``. Each span has a ``start`` and exclusive ``end`` in code points of the
    original text, and ``kept_in``, the first document containing its longest unit. No rows are dropped: a full duplicate
    is left with empty text, and null text stays null. See :mod:`bunkhouse.llm.corpus` for other edge cases.
    """
    kinds = (
        ["document", "line", unit] if unit == "sentence" else sorted({"document", unit})
    )
    occurrences = _find_duplicate_occurrences(
        materialize_compact(_compute_unit_digests(docs, kinds), "unit-digests")
    )
    runs = _find_duplicate_runs(occurrences)
    if unit == "sentence":
        runs = materialize_compact(runs, "unit-runs")
        is_sentence = col("kind") == kinds.index(unit)
        passages = _extend_runs(docs, occurrences, runs.filter(is_sentence), min_words)
        runs = runs.filter(~is_sentence).union(passages.select(*runs.columns))

    raw_spans = collect_list(
        struct("start", "end", "kept_in", "longest").cast(SPAN_TYPE)
    )
    spans = materialize_compact(
        runs.groupBy(*DOC_KEY).agg(_merge_spans(raw_spans).alias("spans")),
        "repeated-spans",
    )
    annotated = with_annotations(
        docs,
        spans,
        lambda annotation: {"removed_spans": coalesce(annotation["spans"], array())},
    )
    removed_chars = expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    deduplicated_text = _remove_spans(col("text"), col("removed_spans"))
    return annotated.withColumns(
        {"text": deduplicated_text, "removed_chars": removed_chars}
    )
