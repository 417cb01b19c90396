"""Statistics over the full text, implemented as built-in expressions. Null text is treated as empty.

A word is a run of characters other than ASCII whitespace. Lines are split on line feeds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def words(text: Column) -> Column:
    return F.regexp_extract_all(_null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return _size(words(text))


def has_word(text: Column) -> Column:
    return _null_to_empty(text).rlike(WORD_PATTERN)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(_null_to_empty(text), F.lit(pattern)).cast("long")


def word_chars(tokens: Column) -> Column:
    """Count the code points in an array of words."""
    return F.length(F.array_join(tokens, "")).cast("long")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(_null_to_empty(text), "\n"), has_word)


def count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return _size(items) - _size(F.array_distinct(items))


def words_in_repeated_ngrams(tokens: Column, n: int = 3) -> Column:
    """Count the words covered by any n-gram that occurs more than once, including its first occurrence.

    Sorting makes equal n-grams adjacent, so the cost is O(m log m) for a text of m words.
    """

    def build_ngram(_: Column, start: Column) -> Column:
        joined = F.concat_ws(
            " ", *(F.get(tokens, start + offset) for offset in range(n))
        )
        return F.struct(joined.alias("words"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            return (ngram.words == F.get(ngrams, index - 1).words) | (
                ngram.words == F.get(ngrams, index + 1).words
            )

        starts = F.filter(ngrams, is_repeated)["start"]
        return _size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        starts, lambda start: F.sequence(start, start + (n - 1))
                    )
                )
            )
        )

    start_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0)))
    return bind(
        F.sort_array(F.transform(start_tokens, build_ngram)), count_covered_words
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _size(items: Column) -> Column:
    return F.size(items).cast("long")
