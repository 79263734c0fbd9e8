"""Month-end model-point preparation and data-quality checks for unit-linked life insurance.

Every operation is a DataFrame-to-DataFrame transformation made of Spark's built-in
expressions, so Catalyst can push filters into the Parquet scan, prune columns and plan
the joins. The sub-packages are:

- ``sources``: reading the coverage extract, the lookups and the second portfolio with
  their declared schemas, and storing results.
- ``functions``: column expressions for the business rules (codes, dates, ages, amounts).
- ``operators``: table transformations (filters, lookup joins, commission tiers,
  valuation fields, savings merge, reinsurance, data-quality checks, skew-safe joins).
- ``plans``: end-to-end jobs and reports that read a folder of tables.
- ``streaming``: Structured Streaming versions of the ingest, audit and report jobs.
"""

from modelpoints.config import RunConfig

__all__ = ["RunConfig"]
