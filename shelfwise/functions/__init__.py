"""Column expressions for cleaning and converting values, built entirely from native Spark functions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` for ``withColumn`` so the optimiser doesn't repeat it in each pushed-down filter."""
    return explode_outer(array(expr))
