"""Ready-to-run jobs.

Every job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write files also take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. CSV and JSON exports only overwrite earlier exports, stateful jobs
resume from their saved state, and all other tables require an unused output path.
"""
