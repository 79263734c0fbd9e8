"""Table transformations of the model-point build and its checks.

Every operator takes and returns DataFrames. Joins between coverages and per-policy
tables are keyed by ``(period, polno)``, so the same code builds one month or many.
"""

KEYS = ("period", "polno")
