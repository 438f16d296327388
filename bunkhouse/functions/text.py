"""String expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    collect_list,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

_WORD_CHARACTERS = r"\p{L}\p{N}"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def title_case(text: Column | str) -> Column:
    """Capitalize each word. Unlike ``initcap``, treat any non-alphanumeric character as a word boundary."""

    def capitalize(token: Column) -> Column:
        first = substring(token, 1, 1)
        rest = substr(token, lit(2))
        # The ASCII fast path avoids loading Spark's Unicode case tables, which takes seconds on each executor.
        ascii_word = concat(
            translate(first, ascii_lowercase, ascii_uppercase), _ascii_lower(rest)
        )
        word = when(octet_length(token) == length(token), ascii_word).otherwise(
            concat(upper(first), lower(rest))
        )
        return when(token.rlike(f"^[{_WORD_CHARACTERS}]"), word).otherwise(token)

    tokens = regexp_extract_all(
        text, lit(f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+"), 0
    )
    return array_join(transform(tokens, capitalize), "")


def readable_name(code: Column | str) -> Column:
    """Convert a code such as ``PRIVATE_BATH`` to ``Private Bath``."""
    return title_case(replace(code, lit("_"), lit(" ")))


def split_distinct(delimited: Column | str) -> Column:
    """Split a ``|``-delimited string into distinct non-empty items, preserving whitespace and case."""
    return array_remove(array_distinct(split(delimited, r"\|")), "")


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters so that inconsistently formatted values match."""
    return _ascii_lower(trim(text))


def sorted_string_agg(column: Column | str) -> Column:
    """Aggregate: concatenate the values in code point order, separated by a comma and a space."""
    return array_join(sort_array(collect_list(column)), ", ")
