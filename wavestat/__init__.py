"""wavestat: Spark-native analytics for multi-wave surveys and official statistics.

The package turns landed survey exports and statistics-cube responses into
clean tables, a star schema, audited quality results and survey estimates
(shares with Wilson intervals, non-response bounds, standardisation, effect
sizes, logistic odds ratios, time-series trends and scenario sizing).

Layout:
    sources/    readers for the landed inputs (tables, CSV exports, JSON cubes)
    functions/  reusable Column expressions (cleaning, decoding, intervals, keys)
    operators/  DataFrame -> DataFrame building blocks, grouped by family
    plans/      named jobs taking (spark, tables_dir), and the whole pipeline
    streaming/  Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
