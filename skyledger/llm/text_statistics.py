"""Word, symbol and repetition counts for a text, as a single Spark expression with no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.words import WORD_PATTERN, split_words

# Must be a power of two, because each hashing step doubles the window width.
WINDOW_WORDS = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` uses it repeatedly or inside a loop."""
    return F.transform(F.array(value), body)[0]


def _zip_shifted(
    values: Column, shift: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one `shift` positions later. Requires size >= `shift`."""

    def zip_slices(array: Column) -> Column:
        count = F.size(array) - shift
        return F.zip_with(
            F.slice(array, 1, count), F.slice(array, 1 + shift, count), combine
        )

    return _let(values, zip_slices)


def _count_covered_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting by hash makes duplicates adjacent. In text order, each duplicate window then adds only
    the words that do not overlap the previous one.
    """
    indexed = F.transform(
        windows, lambda key, pos: F.struct(key.alias("key"), pos.alias("at"))
    )
    duplicate_pairs = _zip_shifted(
        F.sort_array(indexed),
        1,
        lambda a, b: F.when(a.key == b.key, F.array(a.at, b.at)),
    )
    starts = F.sort_array(
        F.flatten(F.filter(duplicate_pairs, lambda pair: pair.isNotNull()))
    )
    increments = _zip_shifted(
        starts, 1, lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS))
    )
    return F.aggregate(increments, F.lit(WINDOW_WORDS), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    windows = words
    for step in range(WINDOW_WORDS.bit_length() - 1):
        windows = _zip_shifted(windows, 1 << step, lambda a, b: F.xxhash64(a, b))
    n_covered = _let(
        windows,
        lambda hashes: F.when(
            _count_duplicates(hashes) > 0, _count_covered_words(hashes)
        ),
    )
    return F.coalesce(F.when(F.size(words) > WINDOW_WORDS, n_covered), F.lit(0))


def _count_duplicates(values: Column) -> Column:
    """Count the elements that duplicate an earlier one."""
    return F.size(values) - F.size(F.array_distinct(values))


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null or empty text.

    `word_chars` counts code points in words, `n_lines` non-blank lines, and `n_dup_lines` non-blank
    lines that duplicate an earlier one. `n_repeat_words` counts words covered by a window of
    `WINDOW_WORDS` words that occurs more than once. Windows are compared by 64-bit hash.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        split_words(text),
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )
