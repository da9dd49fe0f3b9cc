"""Column conversion helpers shared across jobs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    size,
    substring,
    transform,
    translate,
    unhex,
)

ColumnOrName = Column | str


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` uses it repeatedly or inside lambdas."""
    return transform(array(value), body)[0]


def hash_text(text: Column) -> Column:
    """Hash text of any length into a fixed-size join key: the first 128 bits of its SHA-256."""
    return unhex(substring(sha2(text, 256), 1, 32))


def normalize_region_code(text: ColumnOrName) -> Column:
    """Strip leading zeros from a region code. Return null unless it is 1 to 100 in ASCII digits."""
    return nullif(regexp_extract(text, r"^0*(100|[1-9][0-9]?)\z", 1), lit(""))


def parse_strict_integer(text: ColumnOrName) -> Column:
    """Parse an integer, allowing only surrounding spaces, a sign and leading zeros; else null."""
    return regexp_extract(text, r"^ *([-+]?[0-9]+) *\z", 1).try_cast("int")


def normalize_link_id(link_id: ColumnOrName) -> Column:
    """Convert a link id of 0 to null. The register uses both to mean "no link"."""
    return nullif(link_id, lit(0))


def join_with_commas(numbers: ColumnOrName) -> Column:
    """Join the non-null elements of a numeric array with commas. A null array yields null."""
    numbers = col(numbers) if isinstance(numbers, str) else numbers
    return array_join(numbers.cast("array<string>"), ",")


def parent_path(path: ColumnOrName) -> Column:
    """Return the path without its last element."""
    return F.slice(path, 1, greatest(size(path) - 1, lit(0)))


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and replace ё with е to match typical user input."""
    return translate(lower(name), "ё", "е")
