"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Documents and benchmark items are converted to templates, whose sliding windows are prefiltered with a Bloom filter and
joined by hash. Matching windows with the same offset between item and document form a segment. A segment counts only
if its slots are substituted consistently, as when a question is repeated with different parameters.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bunkhouse.llm.bloom import split_by_bloom_filter
from bunkhouse.llm.corpus import (
    DOC_KEY,
    keyed_texts,
    text_or_empty,
    with_annotations,
    exclude_documents,
)
from bunkhouse.llm.templates import NAME, PLACEHOLDERS, as_templates, count_fixed_tokens
from bunkhouse.sources.scratch import materialize, materialize_with_metric

MIN_ITEM_TOKENS = 4
# Templates with fewer fixed tokens, such as a row of numbers, would match anything, so they must match verbatim.
MIN_FIXED_TOKENS = 3


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for contamination matching.

    An item has leaked if ``verbatim_tokens`` of its tokens, or ``min_coverage`` of its fixed tokens, appear unchanged.
    Only matching windows of ``window`` tokens count; a shorter item must match in full. A segment is inconsistent if
    more than ``max_conflicts`` of its substitutions map a value to a second replacement or merge two names.
    """

    window: int = 8
    verbatim_tokens: int = 13
    min_coverage: float = 0.6
    max_conflicts: float = 0.2


def _item_variants(benchmark: DataFrame) -> DataFrame:
    """Build templates for the original and lowercase text of each item.

    The lowercase variant matches copies in which capitalization no longer identifies the names.
    """
    texts = array(text_or_empty(), lower(text_or_empty()))
    variants = benchmark.select("item_id", explode(texts).alias("text")).distinct()
    return as_templates(variants.withColumn("form", xxhash64("item_id", "text")))


def _sliding_windows(templates: DataFrame) -> DataFrame:
    """Return one row per window of ``width`` tokens, with its ``start`` and its template hash as ``shape``."""
    last_start = size("template") - col("width")
    windows = templates.select(
        "*", explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("start")
    )
    return windows.withColumn("shape", xxhash64(_slice_window("template")))


def _slice_window(tokens_col: str) -> Column:
    return F.slice(tokens_col, col("start") + 1, col("width"))


def _window_hash() -> Column:
    is_selective = count_fixed_tokens(_slice_window("template")) >= MIN_FIXED_TOKENS
    return (
        when(is_selective, col("shape"))
        .otherwise(xxhash64(_slice_window("words")))
        .alias("window_hash")
    )


def _match_segments(docs: DataFrame, items: DataFrame, widths: list[int]) -> DataFrame:
    """Collect matched tokens by document, item variant and offset.

    Each token holds its position in the item (``place``) and the document's ``word``.
    """
    item_windows = _sliding_windows(items)
    item_hashes = item_windows.select(
        "form", col("start").alias("item_start"), _window_hash()
    )
    templates = as_templates(keyed_texts(docs)).withColumn(
        "width", explode(lit(widths).cast("array<int>"))
    )
    candidates, _ = split_by_bloom_filter(
        _sliding_windows(templates), item_windows, "shape"
    )
    doc_windows = candidates.select(
        *DOC_KEY, "start", _slice_window("words").alias("found"), _window_hash()
    )
    tokens = doc_windows.join(item_hashes, "window_hash").select(
        "*", posexplode("found").alias("step", "word")
    )
    token = struct((col("item_start") + col("step")).alias("place"), "word")
    offset = (col("start") - col("item_start")).alias("distance")
    return tokens.groupBy(*DOC_KEY, "form", offset).agg(
        collect_set(token).alias("matched")
    )


def _filter_consistent_segments(segments: DataFrame, max_conflicts: float) -> DataFrame:
    """Keep segments where each slot value has one replacement and names stay distinct, within ``max_conflicts``."""
    template = col("template")
    words = col("words")

    def count_distinct(slots_col: str, key_fn) -> Column:
        return size(array_distinct(transform(slots_col, key_fn)))

    def count_substitutions(slots_col: str) -> Column:
        return count_distinct(
            slots_col, lambda slot: concat_ws(" ", words[slot.place], slot.word)
        )

    with_slots = segments.select(
        "*",
        F.filter(
            "matched", lambda token: template[token.place].isin(*PLACEHOLDERS)
        ).alias("slots"),
        F.filter("matched", lambda token: template[token.place] == NAME).alias("names"),
    )
    value_conflicts = count_substitutions("slots") - count_distinct(
        "slots", lambda slot: words[slot.place]
    )
    name_conflicts = count_substitutions("names") - count_distinct(
        "names", lambda slot: slot.word
    )
    return with_slots.filter(
        value_conflicts + name_conflicts <= count_substitutions("slots") * max_conflicts
    )


def _find_leaks(docs: DataFrame, benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one row per contaminated document, with its ``leaks``."""
    num_tokens = size("template")
    width = when(num_tokens >= MIN_ITEM_TOKENS, least(num_tokens, lit(rules.window)))
    variants = _item_variants(benchmark).withColumn("width", width)
    items, widths = materialize_with_metric(variants, "benchmark", collect_set("width"))

    segments = _filter_consistent_segments(
        _match_segments(docs, items, sorted(widths)).join(items, "form"),
        rules.max_conflicts,
    )
    unchanged_tokens = F.filter(
        "matched", lambda token: token.word == col("words")[token.place]
    )
    fixed_tokens = F.filter(
        "matched", lambda token: token.word == col("template")[token.place]
    )
    positions = segments.select(
        *DOC_KEY,
        "item_id",
        "form",
        num_tokens.alias("item_tokens"),
        count_fixed_tokens(col("template")).alias("item_fixed"),
        col("matched.place").alias("matched"),
        unchanged_tokens["place"].alias("unchanged"),
        fixed_tokens["place"].alias("fixed"),
    )
    position_counts = (
        size(array_distinct(flatten(collect_set(name)))).alias(name)
        for name in ("matched", "unchanged", "fixed")
    )
    is_verbatim_match = col("unchanged") >= least(
        "item_tokens", lit(rules.verbatim_tokens)
    )
    is_template_match = col("fixed") >= greatest(
        col("item_fixed") * rules.min_coverage, lit(MIN_FIXED_TOKENS)
    )
    by_variant = positions.groupBy(
        *DOC_KEY, "item_id", "form", "item_tokens", "item_fixed"
    ).agg(*position_counts)
    by_item = (
        by_variant.filter(is_verbatim_match | is_template_match)
        .groupBy(*DOC_KEY, "item_id")
        .agg(
            expr("max(matched / item_tokens) AS coverage"),
            expr("max(matched - unchanged) AS changed_slots"),
        )
    )
    leaks = sort_array(collect_list(struct("item_id", "coverage", "changed_slots")))
    return materialize(by_item.groupBy(*DOC_KEY).agg(leaks.alias("leaks")), "leaks")


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the benchmark items (``item_id``, ``text``) found in each document.

    Each leak holds the ``item_id``, the matched fraction of the item (``coverage``) and the number of
    ``changed_slots``. Matching ignores case, punctuation and whitespace. Null and empty texts are never contaminated.
    Items that are null or shorter than four tokens never match, and items with the same id are treated as one. See
    :mod:`bunkhouse.llm.corpus` for other edge cases.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        return {
            "contaminated": annotation.isNotNull(),
            "leaks": coalesce(annotation["leaks"], array()),
        }

    return with_annotations(docs, _find_leaks(docs, benchmark, rules), build_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the documents that :func:`with_leaks` would flag and return the rest unchanged."""
    return exclude_documents(docs, _find_leaks(docs, benchmark, rules))
