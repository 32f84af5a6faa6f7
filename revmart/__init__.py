"""revmart: subscription-revenue analytics on Apache Spark.

Subpackages:

* functions - Column expressions: strict text parsers, money rounding, revenue rules, hash keys.
* operators - reusable DataFrame operators: dimension joins, data-quality checks,
  period-end snapshots by deltas, skew-safe ordered scans.
* sources   - landing-table schemas, CSV text I/O, stored tables and merges.
* plans     - the star and vault models and their reports, with expected-result SQL beside them.
* jobs      - entry points over a folder of landing tables and the stored star and vault jobs.
* streaming - Structured Streaming jobs that keep the vault tables current.
"""
