"""The retail pipelines, composed from the operators.

Each model is a pure function of DataFrames; each ``*_job(spark, location)``
reads the raw tables at ``location`` and returns the model's DataFrame.
"""
