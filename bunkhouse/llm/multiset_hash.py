"""Additive multiset hashes for document fingerprinting (based on Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo a power of two. The
result ignores paragraph order but reflects multiplicity, and an edit only rehashes the affected paragraphs. Vector
entries are small and zero-centred, so two fingerprints also give an estimate of paragraph overlap. The hash resists
accidental collisions but not adversarial ones. All functions are row-wise column expressions and need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bunkhouse.llm.corpus import let, text_or_empty

MODULUS = 2**16
# Each seeded paragraph hash yields 16 four-bit lanes, mapped to the odd integers from -15 to 15.
SEEDS = 8
SHIFTS = list(range(0, 64, 4))
LANES = SEEDS * len(SHIFTS)


def split_paragraphs(text: Column, separator: str = "\n") -> Column:
    """Split text on a regex separator and drop empty strings. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), separator), "")


def _lane_sums(hashes: Column) -> Column:
    def sum_lane(shift: Column) -> Column:
        def add_nibble(acc: Column, hash_value: Column) -> Column:
            return acc + call_function("shiftright", hash_value, shift).bitwiseAND(15)

        centred_sum = 2 * aggregate(
            hashes, lit(0).cast("long"), add_nibble
        ) - 15 * size(hashes).cast("long")
        return centred_sum.bitwiseAND(MODULUS - 1)

    return transform(lit(SHIFTS), sum_lane)


def multiset_hash(paragraphs: Column) -> Column:
    """Hash an array of paragraphs to ``LANES`` integers below ``MODULUS``, all zero if the array is null or empty."""

    def sum_hashes(non_null: Column) -> Column:
        hashes_by_seed = transform(
            lit(list(range(SEEDS))),
            lambda seed: transform(
                non_null, lambda paragraph: xxhash64(seed, paragraph)
            ),
        )
        return flatten(transform(hashes_by_seed, _lane_sums))

    return let(array_compact(coalesce(paragraphs, array())), sum_hashes)


def insert_paragraphs(fingerprint: Column, paragraphs: Column) -> Column:
    """Add paragraphs to a fingerprint without reading the rest of the document."""
    return zip_with(
        fingerprint,
        multiset_hash(paragraphs),
        lambda lane, delta: (lane + delta).bitwiseAND(MODULUS - 1),
    )


def delete_paragraphs(fingerprint: Column, paragraphs: Column) -> Column:
    """Remove paragraphs from a fingerprint without reading the rest of the document."""
    return zip_with(
        fingerprint,
        multiset_hash(paragraphs),
        lambda lane, delta: (lane - delta).bitwiseAND(MODULUS - 1),
    )


def _to_signed(lane: Column) -> Column:
    return lane.bitwiseXOR(MODULUS // 2) - MODULUS // 2


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: _to_signed(a) * _to_signed(b))
    return aggregate(products, lit(0).cast("long"), lambda acc, product: acc + product)


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs shared by two fingerprints. Only identical fingerprints score 1.

    Returns the Tanimoto coefficient, clamped to a minimum of 0. Unrelated documents score within about 0.05 of 0.
    """

    def compute_coefficient(dot_product: Column) -> Column:
        return greatest(
            dot_product / (_dot(left, left) + _dot(right, right) - dot_product),
            lit(0.0),
        )

    return when(left == right, 1.0).when(
        left != right, let(_dot(left, right), compute_coefficient)
    )


def to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as four lowercase hex digits per lane."""
    return lower(
        array_join(transform(fingerprint, lambda lane: lpad(F.hex(lane), 4, "0")), "")
    )


def from_hex(hex_str: Column) -> Column:
    return transform(
        regexp_extract_all(hex_str, lit(".{4}"), 0),
        lambda lane: conv(lane, 16, 10).cast("long"),
    )


def with_fingerprints(docs: DataFrame, separator: str = "\n") -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``. Null or empty text yields all zeros.

    Document ids and duplicate rows do not affect the result. Other columns are preserved.
    """
    return docs.withColumn(
        "fingerprint", multiset_hash(split_paragraphs(col("text"), separator))
    )


def with_edits(
    docs: DataFrame, start: Column, end: Column, replacement: Column
) -> DataFrame:
    """Replace a span of each ``text`` and add ``edited_text``, ``edited_fingerprint`` and ``near_edited``.

    The input must have a ``fingerprint`` computed with lines as paragraphs. Only paragraphs affected by the edit are
    rehashed, and ``near_edited`` is the :func:`tanimoto_similarity` of the original and edited fingerprints. Offsets
    are zero-based code points, clamped to the text. A null ``start`` defaults to 0. ``end`` is exclusive; if it is null
    or before ``start``, nothing is removed. A null text or replacement is treated as empty. Other columns are preserved.
    """
    text = text_or_empty()
    new_span = coalesce(replacement, lit(""))
    start_pos = greatest(start, lit(0)).cast("int")
    end_pos = greatest(end, start_pos).cast("int")
    prefix = F.left(text, start_pos)
    old_span = substr(text, start_pos + 1, end_pos - start_pos)
    suffix = substr(text, end_pos + 1)

    def get_affected_lines(span: Column) -> Column:
        return split_paragraphs(
            concat(
                substring_index(prefix, "\n", -1),
                span,
                substring_index(suffix, "\n", 1),
            )
        )

    updated = insert_paragraphs(
        delete_paragraphs(col("fingerprint"), get_affected_lines(old_span)),
        get_affected_lines(new_span),
    )
    edited = docs.withColumns(
        {"edited_text": concat(prefix, new_span, suffix), "edited_fingerprint": updated}
    )
    return edited.withColumn(
        "near_edited",
        tanimoto_similarity(col("fingerprint"), col("edited_fingerprint")),
    )
