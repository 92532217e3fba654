"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace characters, and a regex for the words they delimit.
WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would recompute it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(values: Column, data_type: str = "double") -> Column:
    """Sum the elements of a numeric array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """Compute an array's prefix sums by doubling; appending one at a time would be quadratic."""

    def add_shifted(sums: Column, level: Column) -> Column:
        step = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))
        )

    levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(levels, values, add_shifted)
