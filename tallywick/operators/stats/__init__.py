"""Statistical functions implemented as Spark aggregations.

Inputs are *frequency-weighted values*: rows with grouping columns (``by``), a ``value`` and an
integer ``weight`` giving the number of observations with that value. Two-sample functions also
require a ``side`` column, either ``'a'`` or ``'b'``. All groups are computed in a single query
plan. Null values are ignored, and undefined results are returned as null.
"""
