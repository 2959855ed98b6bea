"""Column expressions for cleaning and formatting scalar values."""

from collections.abc import Callable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    create_map,
    explode,
    expr,
    lit,
    try_element_at,
    when,
)

NOT_AVAILABLE = "N/A"

_DECIMAL = r"^ *+[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+ *+\z"
_INTEGER = r"^ *+[+-]?+\d++ *+\z"


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter that references
    it, but Spark does not push those filters through a generator.
    """
    return explode(array(value))


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite doubles with null."""
    return expr(f"IF(abs({value}) < double('Infinity'), {value}, NULL)")


def parse_number(text: str) -> Column:
    """Parse ASCII decimal text as a finite double; null for invalid input like '98.6F' or '36,8'."""
    number_sql = f"try_cast(IF({text} RLIKE r'{_DECIMAL}', {text}, NULL) AS DOUBLE)"
    # Modulo infinity preserves finite values and turns overflow into NaN, parsing the text once.
    return expr(f"nanvl({number_sql} % double('Infinity'), NULL)")


def is_number_text(text: Column) -> Column:
    """Return whether `parse_number` can parse the text."""
    return text.rlike(_DECIMAL) & (F.abs(text.try_cast("double")) < float("inf"))


def is_integer_text(text: Column) -> Column:
    """Return whether the text is ASCII digits with an optional sign and surrounding spaces."""
    return text.rlike(_INTEGER)


def is_not_blank(text: str) -> Column:
    """Return whether the text is non-null and non-empty after trimming spaces."""
    return expr(f"{text} IS NOT NULL AND trim({text}) != ''")


def normalize_label(text: str) -> Column:
    """Trim and uppercase a label using locale-independent rules."""
    return expr(f"collate(upper(collate(trim({text}), 'UNICODE')), 'UTF8_BINARY')")


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def translate(value: str | Column, mapping: Mapping) -> Column:
    """Look up `value` in a small `mapping`, returning null if there is no match."""
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(lookup_map, value)


def format_value(value: str) -> Column:
    """Format a string or integer for display, with N/A for null."""
    return expr(f"coalesce(CAST({value} AS STRING), '{NOT_AVAILABLE}')")


def format_decimal(value: str) -> Column:
    """Format a double in its shortest form with at least one decimal (97.0), with N/A for null."""
    fixed_point = rf"regexp_replace(string(CAST({value} AS DECIMAL(38, 21))), r'(\.\d+?)0+$', '$1')"
    # Spark uses scientific notation at these magnitudes, although fixed-point is still readable.
    use_fixed_point = (
        f"abs({value}) BETWEEN 1e-4 AND 1e-3 OR abs({value}) BETWEEN 1e7 AND 1e16"
    )
    return format_value(f"IF({use_fixed_point}, {fixed_point}, string({value}))")


def fill_template(template: str, format_field: Callable[[str], Column]) -> Column:
    """Render `template`, replacing each {name} with the string column `format_field(name)`."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if name:
            parts.append(format_field(name))
    return concat(*parts)
