"""Batch jobs. Each takes a SparkSession and the location of its input tables, and returns a DataFrame.

Jobs that persist tables also take ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Where ``rank`` is optional, :func:`reelrank.plans.models.select_stored_model`
selects the model.

Each module has a companion ``*_sql`` module with reference DuckDB queries for its deterministic jobs.
The tests compare the job output against these queries.
"""
