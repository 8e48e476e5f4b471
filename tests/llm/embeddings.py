"""Small synthetic embedding tables for tests."""

import math

from pyspark.sql.functions import lit

from tests.helpers import table

CONFLICTING_COLUMNS = "vector part other shard score rank windows least node".split()


def embeddings(spark, rows):
    """Build a ``(vec_id, embedding, label)`` table, plus columns that collide with internal ones."""
    df = table(spark, list(rows), "vec_id long, embedding array<float>, label int")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def invalid_rows(first_id, step):
    """Return rows every operator must ignore: null or non-finite embeddings, and a null ID."""
    vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1.0, -math.inf]]
    return [
        *((first_id + n * step, v, 0) for n, v in enumerate(vectors)),
        (None, [9.0, 9.0], 0),
    ]
