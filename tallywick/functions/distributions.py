"""Tail probabilities and related special functions, evaluated in the JVM.

These call Commons Math, which ships with Spark. Spark treats such calls as non-deterministic, so
compute them in a separate ``select`` before aggregating. Null inputs return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def student_t_two_sided_p_value(t: str, dof: str) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t with ``dof`` degrees of freedom."""
    t_squared = f"pow({t}, 2)"
    denominator = f"{t_squared} + ({dof})"
    # Two equivalent forms of the incomplete beta integral. The first stays accurate near 0 when
    # dof is in the billions; the second stays accurate in the far tail.
    central = _commons_math_sql(
        "Beta",
        "regularizedBeta",
        f"{t_squared} / ({denominator})",
        "0.5",
        f"({dof}) / 2",
    )
    tail = _commons_math_sql(
        "Beta", "regularizedBeta", f"({dof}) / ({denominator})", f"({dof}) / 2", "0.5"
    )
    return expr(
        f"CASE WHEN {t_squared} < 1 THEN 1 - {central} WHEN {t_squared} >= 1 THEN {tail} END"
    )


def normal_upper_tail(z: str) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return expr(_commons_math_sql("Erf", "erfc", f"({z}) / sqrt(2)") + " / 2")


def normal_two_sided_p_value(z: str) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return expr(_commons_math_sql("Erf", "erfc", f"abs({z}) / sqrt(2)"))


def normal_quantile(probability: str) -> Column:
    """Return the standard normal quantile (inverse CDF) at ``probability``."""
    return expr(
        "sqrt(2) * " + _commons_math_sql("Erf", "erfInv", f"2 * ({probability}) - 1")
    )


def log_gamma(x: str) -> Column:
    """Return the natural logarithm of the gamma function."""
    return expr(_commons_math_sql("Gamma", "logGamma", x))


def _commons_math_sql(class_name: str, method: str, *args: str) -> str:
    args_sql = ", ".join(f"double({arg})" for arg in args)
    return f"double(try_reflect('org.apache.commons.math3.special.{class_name}', '{method}', {args_sql}))"
