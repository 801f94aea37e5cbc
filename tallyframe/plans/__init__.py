"""End-to-end jobs: read a dataset folder, run an analysis, optionally publish.

Each job takes ``(spark, base)`` where ``base`` is a dataset folder holding one
``<table>.parquet`` per raw table, and returns a DataFrame. Jobs that publish
files take an ``output_dir`` as well and write only when it is given.
"""
