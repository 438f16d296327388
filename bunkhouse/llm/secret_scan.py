"""Detect credentials and use corpus-wide owner counts to classify which are likely to be live.

A value found under many unrelated owners is assumed to be copied from documentation. A value with a single owner is
assumed to belong to that owner, regardless of repository count. Candidates are only shuffled or written as hashes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from bunkhouse.llm.corpus import DOC_KEY, keyed_texts, with_annotations
from bunkhouse.sources.scratch import materialize


class Detector(NamedTuple):
    """A regex rule. A ``pattern`` match is a candidate if its capture ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


# Matches from these detectors are always reported, regardless of verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 0, 20),
    Detector("hex", r"[0-9a-f]{24,}", 0, 24),
)

# Published formats for service tokens, JWTs, URL credentials and private keys. Benign matches are not reported.
EXTRA_DETECTORS = (
    Detector(
        "service",
        r"(?<![\w-])(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza|eyJ[\w-]+\.[\w-]+\.)[\w-]{20,}",
        0,
        24,
    ),
    Detector("login", r"://[^\s:/@]+:([^\s/@]+)@", 1, 6),
    Detector(
        "key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z ]*PRIVATE KEY-----",
        1,
        32,
    ),
)
DETECTORS = BASE_DETECTORS + EXTRA_DETECTORS

# Common placeholders used in place of real credentials.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxxx"
)
MIN_DISTINCT_CHARACTERS = 5
BENIGN_CATEGORIES = ("example", "placeholder")


def _detector_field(field: str) -> Column:
    return lit([getattr(detector, field) for detector in DETECTORS])[col("detector")]


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return one row per detector match with its ``length``, preceding ``gap``, value hash and ``looks_live`` flag."""
    match_arrays = array(
        *(
            regexp_extract_all("text", lit(detector.pattern), 0)
            for detector in DETECTORS
        )
    )
    by_detector = texts.select(
        "*", posexplode(match_arrays).alias("detector", "found")
    ).filter("size(found) > 0")
    with_gaps = by_detector.withColumn(
        "gaps", split("text", _detector_field("pattern"))
    )
    matches = with_gaps.select("*", posexplode("found").alias("number", "match"))
    extracted = call_function(
        "regexp_extract",
        col("match"),
        _detector_field("pattern"),
        _detector_field("group"),
    )
    value = col("value")
    num_distinct_chars = size(array_distinct(split(value, "")))
    return matches.withColumn("value", extracted).select(
        *DOC_KEY,
        "owner",
        "repository",
        "detector",
        "number",
        length(col("gaps")[col("number")]).alias("gap"),
        length("match").alias("length"),
        when(length(value) >= _detector_field("shortest"), sha2(value, 256)).alias(
            "value_sha256"
        ),
        (
            (num_distinct_chars >= MIN_DISTINCT_CHARACTERS)
            & ~value.rlike(PLACEHOLDER_PATTERN)
        ).alias("looks_live"),
    )


def _count_repositories_and_owners(matches: DataFrame) -> DataFrame:
    """Count distinct ``repositories`` and ``owners`` per value, pre-aggregating hot keys before each shuffle."""
    distinct_repos = (
        matches.filter("value_sha256 IS NOT NULL")
        .select("value_sha256", "owner", "repository")
        .distinct()
    )
    by_owner = distinct_repos.groupBy("value_sha256", "owner").count()
    return by_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def with_secrets(
    docs: DataFrame, owner: str, repository: str, min_example_owners: int = 3
) -> DataFrame:
    """Scan each full text and add a ``secrets`` array, sorted by start offset and then by ``DETECTORS`` order.

    ``owner`` and ``repository`` name the columns that identify a document's source; null counts as a distinct value.
    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of the match in code points, ``value_sha256``,
    corpus-wide counts of the ``repositories`` and ``owners`` with that value, and the first applicable ``verdict``:

    - "example" if the value has at least ``min_example_owners`` owners.
    - "placeholder" if it has too few distinct characters or matches ``PLACEHOLDER_PATTERN``.
    - "live" if it has exactly one owner, otherwise "shared".

    Null or empty text yields no secrets. See :mod:`bunkhouse.llm.corpus` for other edge cases.
    """
    texts = keyed_texts(
        docs, col(owner).alias("owner"), col(repository).alias("repository")
    )
    matches = materialize(_find_matches(texts), "secret-candidates")
    running_window = Window.partitionBy(*DOC_KEY, "detector").orderBy("number")
    end_offset = F.sum(col("gap") + col("length")).over(running_window)
    with_offsets = (
        matches.drop("owner", "repository").distinct().withColumn("end", end_offset)
    )
    verdict = (
        when(col("owners") >= min_example_owners, "example")
        .when(~col("looks_live"), "placeholder")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    classified = with_offsets.join(
        materialize(_count_repositories_and_owners(matches), "secret-owners"),
        "value_sha256",
    ).withColumns(
        {
            "start": col("end") - col("length"),
            "kind": _detector_field("kind"),
            "verdict": verdict,
        }
    )
    reported = classified.filter(
        (col("detector") < len(BASE_DETECTORS))
        | ~col("verdict").isin(*BENIGN_CATEGORIES)
    )
    secret = struct(
        "kind", "start", "end", "value_sha256", "repositories", "owners", "verdict"
    )
    sorted_secrets = sort_array(
        collect_list(struct("start", "detector", secret.alias("secret")))
    )
    findings = materialize(
        reported.groupBy(*DOC_KEY).agg(sorted_secrets["secret"].alias("secrets")),
        "secrets",
    )
    return with_annotations(
        docs,
        findings,
        lambda finding: {"secrets": coalesce(finding["secrets"], array())},
    )
