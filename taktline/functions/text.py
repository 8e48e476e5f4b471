"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, regexp_replace, rtrim, upper, when

from taktline.functions.columns import ColumnOrName, as_column

# Spark has no function for Unicode decomposition, but ships this class for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_text(text: ColumnOrName) -> Column:
    """Strip accents and trailing spaces from ``text`` and convert it to upper case."""
    text = as_column(text)
    compatibility_forms = lit(False)
    decomposed = reflect(lit(_NORMALIZER), lit("decompose"), text, compatibility_forms)
    return when(
        text.isNotNull(), rtrim(upper(regexp_replace(decomposed, r"\p{M}", "")))
    )
