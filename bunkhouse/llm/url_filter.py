"""Match URLs against nested allow and block rules using a sort-merge range join.

With its labels reversed, a host has each of its parent domains as a prefix. Strings that share a prefix form an
interval in sort order, and these intervals nest. URLs and interval endpoints are sorted together, and a sweep line
tracks the stack of open intervals. One sweep matches each URL to rule hosts, and a second to their paths. Neither side
is broadcast, and a skewed host is spread across many range partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from bunkhouse.llm.corpus import join_annotations
from bunkhouse.operators.ordered import fill_forward, with_preceding_sum
from bunkhouse.sources.scratch import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so a prefix followed by it sorts just after all strings with that prefix.
UPPER_BOUND_SENTINEL = b"\xff"


def _lower_ascii(text: Column) -> Column:
    return translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` after the first ``://``. Both are empty without one."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def _reversed_host(host: Column) -> Column:
    """``www.example.com`` becomes ``com.example.www.``; the last dot keeps ``com.examples.`` out of its interval."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def with_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``: the entries whose prefix matches the start of each point's ``key``, shortest prefix first.

    ``prefixes`` has a unique ``prefix`` and an ``entry``. An interval's start writes its entry to the stack level for
    its depth, and its end decrements the depth. Each point reads the levels up to the most recent depth.
    """
    start = col("prefix").cast("binary")
    bounds = F.stack(
        lit(2), start, lit(1), concat(start, lit(UPPER_BOUND_SENTINEL)), lit(-1)
    )
    bounds = with_preceding_sum(
        prefixes.select("entry", bounds.alias("position", "step")),
        [],
        ["position"],
        "step",
        "open",
    )
    bounds, max_depth = materialize_with_metric(
        bounds.withColumn("depth", expr("open + step")), "intervals", F.max("depth")
    )
    level_columns = {
        f"level_{level}": when(
            (col("step") == 1) & (col("depth") == level), col("entry")
        )
        for level in range(1, (max_depth or 1) + 1)
    }
    events = bounds.withColumns(level_columns).select(
        "position", lit(False).alias("is_point"), "depth", *level_columns
    )
    probes = points.withColumns(
        {"position": col("key").cast("binary"), "is_point": lit(True)}
    ).drop("key")
    other_columns = [column for column in points.columns if column != "key"]
    combined = events.unionByName(probes, allowMissingColumns=True)
    filled = fill_forward(
        combined,
        [],
        ["position", "is_point", *other_columns],
        ["depth", *level_columns],
    )
    stack = F.slice(array(*level_columns), 1, coalesce("depth", lit(0)).cast("int"))
    return filled.filter("is_point").select(*other_columns, stack.alias("stack"))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    complete_rules = rules.select("host", "path", "verdict").dropna(
        subset=["host", "verdict"]
    )
    verdict_error = raise_error(
        concat(lit("A rule must allow or block, not "), "verdict")
    )
    is_block = when(
        col("verdict").isin(ALLOW, BLOCK), col("verdict") == BLOCK
    ).otherwise(verdict_error)
    keys = (
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    deduped = complete_rules.groupBy(*keys).agg(
        when(bool_or(is_block), BLOCK).otherwise(ALLOW).alias("verdict")
    )
    return deduped.withColumns(
        {"domain": _reversed_host(col("host")), "rule": concat("host", "path")}
    )


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and the resulting ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix. The longest rule takes
    precedence, with ties broken by the longer host, then by block over allow. Rules with a null host or verdict are
    ignored, and a null path is treated as empty. If nothing matches (e.g. a null URL or no rules), ``rule`` is null
    and the verdict is ``default``. Returns one row per page; other columns pass through.
    """
    rules = materialize(_normalize_rules(rules), "url-rules")
    url_parts = split_url(col("url"))
    urls = materialize(
        pages.select(
            *(part.alias(name) for name, part in url_parts.items())
        ).distinct(),
        "places",
    )

    domain_prefixes = rules.selectExpr("domain AS prefix", "domain AS entry").distinct()
    host_matches = with_matching_prefixes(
        urls.withColumn("key", _reversed_host(col("host"))), domain_prefixes
    )
    by_domain = host_matches.select("host", "path", explode("stack").alias("domain"))

    path_key = concat_ws("/", "domain", "path")
    ranked_rule = struct(
        length("rule").alias("length"),
        length("host").alias("host_length"),
        "rule",
        "verdict",
    )
    path_prefixes = rules.select(path_key.alias("prefix"), ranked_rule.alias("entry"))
    path_matches = with_matching_prefixes(
        by_domain.select("host", "path", path_key.alias("key")), path_prefixes
    )
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max(try_element_at("stack", lit(-1))).alias("winner")
    )

    annotated, annotation_col = join_annotations(pages, best_matches, url_parts)
    best_match = col(annotation_col)["winner"]
    verdict = coalesce(best_match["verdict"], lit(default))
    return annotated.withColumns(
        {**url_parts, "rule": best_match["rule"], "verdict": verdict}
    ).drop(annotation_col)
