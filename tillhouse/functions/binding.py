"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark otherwise inlines the expression into conditionals and higher-order function lambdas,
    re-evaluating it for every branch and array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
