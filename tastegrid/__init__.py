"""tastegrid: rating analytics and collaborative filtering on Spark DataFrames.

The library works on one sparse user x restaurant matrix of explicit ratings,
held in long form as ``(user_id, item_id, rating)``.  Modules:

- ``sources``    reading and writing tables, wide uploads, templates and answers
- ``functions``  column expressions (label parsing, half-even rounding, hashing)
- ``operators``  DataFrame -> DataFrame building blocks (cleaning, profiles,
                 ordering, similarity, predictors, clustering, imputation)
- ``plans``      end-to-end jobs that read a folder of tables and return results
- ``streaming``  Structured Streaming jobs over the rating log
"""

__all__ = ["session"]
