"""Bounded edit distance checks, implemented as column expressions that run in the JVM."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    bitwise_not,
    call_function,
    encode,
    getbit,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    replace,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

MAX_EDITS = 30

_COLUMNS_PER_CHECK = 32
# Spark's banded Levenshtein takes quadratic time, which becomes noticeable around this length.
_LONG_TEXT_THRESHOLD = 1024
_HISTOGRAM_BINS = 32


def to_utf32(text: Column | str) -> Column:
    """Encode text as UTF-32 for constant-time character access."""
    return encode(text, "UTF-32")


def utf32_length(utf32_text: Column) -> Column:
    """Return the number of characters in text encoded by `to_utf32`."""
    return shiftright(F.length(utf32_text), 2)


def utf32_substring(utf32_text: Column, start: Column, length: Column | int) -> Column:
    """Return `length` characters of UTF-32 text from the zero-based index `start`."""
    return substring(utf32_text, 4 * start + 1, 4 * length)


def with_char_histogram(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add a character histogram of `text_col`, binned by the low bits of each code point."""
    characters = array_remove(split(text_col, ""), "")
    bins = transform(characters, lambda char: F.char(F.ascii(char) % _HISTOGRAM_BINS))
    df = df.withColumn(output_col, array_join(bins, ""))
    remainders = (replace(output_col, lit(chr(i))) for i in range(_HISTOGRAM_BINS))
    counts = (
        octet_length(output_col) - octet_length(remainder) for remainder in remainders
    )
    return df.withColumn(output_col, array(*counts))


def edit_distance_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on edit distance from two `with_char_histogram` histograms.

    The bound holds because each edit increments at most one bin and decrements at most one.
    """

    def count_excess(a: Column, b: Column) -> Column:
        return sum(greatest(a[i] - b[i], lit(0)) for i in range(_HISTOGRAM_BINS))

    return greatest(count_excess(left, right), count_excess(right, left))


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance over code points is at most `max_edits`.

    Skips the common prefix, then applies Hyyrö's (2003) banded variant of Myers's
    bit-parallel algorithm, which packs the 2 * max_edits + 1 relevant diagonals into one integer
    and exits early once the distance exceeds the limit.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The band holds 0 to {MAX_EDITS} edits.")

    def compare(pair: Column) -> Column:
        length_diff = utf32_length(pair["rows"]) - utf32_length(pair["columns"])
        distance = _let(
            _common_prefix(pair),
            lambda start: _banded_distance(pair, length_diff, start, max_edits),
        )
        return (F.abs(length_diff) <= max_edits) & (distance <= max_edits)

    return _let(
        struct(to_utf32(left).alias("rows"), to_utf32(right).alias("columns")), compare
    )


def within_budget(
    left: Column, right: Column, budget: Column, min_budget: int
) -> Column:
    """Check whether the edit distance is within a per-row `budget` of at least `min_budget`.

    The common prefix and suffix are trimmed first. `within_edits` handles the minimum budget and
    serves as a fast path for long strings. Other cases fall back to Spark's banded Levenshtein.
    """

    def levenshtein_within(a: Column, b: Column, max_edits: Column) -> Column:
        return call_function("levenshtein", a, b, max_edits) >= 0

    def compare(texts: Column) -> Column:
        a, b = texts[0], texts[1]
        max_length = greatest(F.length(a), F.length(b))
        # Equal-length prefixes differ by at most the full distance plus the length difference.
        prefix_budget = budget + F.abs(F.length(a) - F.length(b))
        prefixes = (substring(text, 1, 2 * prefix_budget + 4) for text in (a, b))
        use_bit_parallel = (budget == min_budget) | (max_length > _LONG_TEXT_THRESHOLD)
        return (
            when(max_length <= budget, True)
            .when(when(use_bit_parallel, within_edits(a, b, min_budget)), True)
            .when(
                levenshtein_within(*prefixes, prefix_budget) & (budget > min_budget),
                levenshtein_within(a, b, budget),
            )
            .otherwise(False)
        )

    trimmed = _let(_reverse_suffixes(array(left, right)), _reverse_suffixes)
    return _let(trimmed, compare)


def _reverse_suffixes(texts: Column) -> Column:
    """Strip the common prefix from an array of two texts and reverse each remaining suffix."""

    def strip_and_reverse(prefix_length: Column) -> Column:
        return transform(texts, lambda text: reverse(substr(text, prefix_length + 1)))

    pair = struct(to_utf32(texts[0]).alias("rows"), to_utf32(texts[1]).alias("columns"))
    return _let(_let(pair, _common_prefix), strip_and_reverse)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _common_prefix(pair: Column) -> Column:
    rows, columns = pair["rows"], pair["columns"]
    min_length = least(utf32_length(rows), utf32_length(columns))

    def extend_prefix(length: Column, stride: Column) -> Column:
        is_match = utf32_substring(rows, length, stride) == utf32_substring(
            columns, length, stride
        )
        return when(
            (length + stride <= min_length) & is_match, length + stride
        ).otherwise(length)

    powers = sequence(log2(min_length + 1).cast("int"), lit(0))
    strides = transform(powers, lambda power: call_function("shiftleft", lit(1), power))
    return aggregate(strides, lit(0), extend_prefix)


def _make_state(vp: Column, vn: Column, distance: Column) -> Column:
    """Pack the +1 and -1 vertical delta bit vectors (VP, VN) and the final diagonal's distance."""
    return struct(vp.alias("rising"), vn.alias("falling"), distance.alias("distance"))


def _banded_distance(
    pair: Column, length_diff: Column, start: Column, max_edits: int
) -> Column:
    """Return the edit distance from `start` onwards. Results above `max_edits` may be inexact."""
    rows, columns = pair["rows"], pair["columns"]
    band_mask = _long_literal(2 ** (2 * max_edits + 1) - 1)
    upper_mask = _long_literal(2**max_edits - 1)

    def build_match_mask(col_idx: Column) -> Column:
        def match_bit(shift: int) -> Column:
            is_match = utf32_substring(rows, col_idx + shift, 1) == utf32_substring(
                columns, col_idx, 1
            )
            return when(
                (col_idx + shift >= start) & is_match, 2 ** (max_edits + shift)
            ).otherwise(0)

        return reduce(
            Column.bitwiseOR,
            map(match_bit, range(-max_edits, max_edits + 1)),
            _long_literal(0),
        )

    def process_column(state: Column, col_idx: Column) -> Column:
        vp, vn = state["rising"], state["falling"]

        def find_zero_diagonals(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            shifted_d0 = shiftright(d0, 1)
            next_vp = d0.bitwiseAND(vp).bitwiseOR(bitwise_not(shifted_d0.bitwiseOR(hp)))
            distance = state["distance"] + 1 - getbit(d0, length_diff + max_edits)
            return _make_state(
                next_vp.bitwiseAND(band_mask), shifted_d0.bitwiseAND(hp), distance
            )

        next_state = _let(
            _let(build_match_mask(col_idx), find_zero_diagonals), update_state
        )
        return when(state["distance"] <= max_edits, next_state).otherwise(state)

    def process_block(state: Column, block_start: Column) -> Column:
        block_end = least(block_start + _COLUMNS_PER_CHECK, utf32_length(columns)) - 1
        next_state = aggregate(sequence(block_start, block_end), state, process_column)
        return when(
            (state["distance"] <= max_edits) & (block_start <= block_end), next_state
        ).otherwise(state)

    block_starts = sequence(start, utf32_length(columns), lit(_COLUMNS_PER_CHECK))
    initial_state = _make_state(
        band_mask.bitwiseXOR(upper_mask), upper_mask, F.abs(length_diff)
    )
    return aggregate(block_starts, initial_state, process_block)["distance"]
