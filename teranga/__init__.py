"""Mobile-money payment analytics on Apache Spark.

The package ingests payment and exchange-rate messages, validates them against
the stored tables' constraints, flags suspicious payments with fixed rules,
reprices and merges a product catalogue, keeps daily statistics, answers
reporting queries and writes date-partitioned exports.

Layout:

- ``schemas``: the stored tables' and landed messages' schemas.
- ``functions``: Column expressions (formatting, rounding, JSON, dates).
- ``sources``: readers for stored tables, landed message tables, streams and
  the catalogue CSV.
- ``operators``: DataFrame-to-DataFrame steps (decoding, validation, rules,
  merges, reports, statistics, data-quality checks).
- ``sinks``: table appends, dated exports and message publishing.
- ``streaming``: Structured Streaming jobs over the payment and rate streams.
- ``plans``: batch jobs and one function per named query, taking
  ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
