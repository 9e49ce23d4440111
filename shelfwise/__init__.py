"""shelfwise: collaborative-filtering recommendations for a book catalogue on Spark.

Every job is a DataFrame plan: ratings are joined to the catalogue and the
reader registry, encoded with frequency-ordered dictionaries, split by a seeded
hash, factorized with non-negative alternating least squares, scored, ranked
and titled.  Nothing that grows with the data is collected to the driver.

Subpackages
-----------
sources     table, CSV and model-bundle readers and writers
functions   column expressions (rating parsing, hashing, dot products, display lines)
operators   reusable DataFrame operators (joins, dictionaries, splits, factor solves,
            blocked top-k scoring, metrics, validation, reports, sketches)
plans       end-to-end jobs that read the raw tables from a folder
streaming   Structured Streaming jobs over the rating feed and the request stream
"""

__version__ = "0.1.0"
