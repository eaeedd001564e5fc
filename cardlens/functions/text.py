"""String normalization. Only U+0020 counts as a space."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, trim

from cardlens.functions.columns import ColumnOrName


def normalize_spaces(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces."""
    return regexp_replace(trim(text), " {2,}", " ")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
