"""Expansion of expensive struct expressions into columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct's fields into columns in a ``select``, evaluating it once per row.

    With a plain ``struct.*`` the optimiser would inline the whole parse expression into every
    downstream filter on one of the fields. It does not push filters through a generator.
    """
    return inline(array(struct_col))
