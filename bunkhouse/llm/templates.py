"""Convert texts to templates: token sequences with numbers, names and units replaced by typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
    zip_with,
)

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

# Matches a word, or a numeral with its separators. Other punctuation, symbols and whitespace only delimit tokens.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,6}"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and proportion with a regular -s plural.
REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree
""".split()

# Units with irregular plurals, and abbreviations.
OTHER_UNITS = "inch inches foot feet yen percent mm cm km ft mg kg oz lb lbs ml sec min hr hrs mph kph usd eur".split()

UNITS = [*REGULAR_UNITS, *(f"{unit}s" for unit in REGULAR_UNITS), *OTHER_UNITS]

# English words that often start a sentence, so capitalization does not imply a name.
SENTENCE_STARTERS = """
    after all an and are as at because before but by calculate can compute did do does during each every find for from
    given he her his how if in is it its let of on she since so solve suppose that the their then there these they
    this to was we were what when where which while who why with you
""".split()


def _canonicalize_token(token: Column, word: Column) -> Column:
    is_numeral = token < "A"
    is_name = (
        (token != word)
        & token.rlike(r"^\p{Lu}.*\p{Ll}")
        & ~word.isin(SENTENCE_STARTERS)
    )
    placeholder = when(word.isin(UNITS), UNIT).otherwise(NUMBER)
    return (
        when(word.isin(NUMBER_WORDS + UNITS), placeholder)
        .when(is_numeral, NUMBER)
        .when(is_name, NAME)
        .otherwise(word)
    )


def as_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: its lowercased ``words`` and their ``template``.

    A name is a capitalized word that contains a lowercase letter and is not in ``SENTENCE_STARTERS``. The rule is
    position-independent, so a passage has the same template wherever it appears.
    """
    other_columns = [column for column in texts.columns if column != "text"]
    tokens = texts.select(
        *other_columns,
        regexp_extract_all("text", lit(TOKEN_PATTERN), 0).alias("tokens"),
    )
    words = tokens.withColumn("words", transform("tokens", lambda token: lower(token)))
    return words.select(
        *other_columns,
        "words",
        zip_with("tokens", "words", _canonicalize_token).alias("template"),
    )


def count_fixed_tokens(template: Column) -> Column:
    """Count the tokens that are not placeholders."""
    for placeholder in PLACEHOLDERS:
        template = array_remove(template, placeholder)
    return size(template)
