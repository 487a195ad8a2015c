"""Tail probabilities as columns, computed in the JVM by the Commons Math library that ships with Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, when

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def _call_special_function(
    class_name: str, method: str, *args: Column | float
) -> Column:
    """Call a static Java method with arguments cast to double. Return null if any argument is null."""
    doubles = [lit(arg).cast("double") for arg in args]
    result = java_method(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method), *doubles
    )
    return when(sum(doubles).isNotNull(), result.cast("double"))


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF at `z`."""
    return _call_special_function("Erf", "erfc", -z / math.sqrt(2)) / 2


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", degrees_of_freedom / 2, statistic / 2
    )


def student_two_sided(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic."""
    x = degrees_of_freedom / (degrees_of_freedom + t * t)
    return _call_special_function(
        "Beta", "regularizedBeta", x, degrees_of_freedom / 2, 0.5
    )
