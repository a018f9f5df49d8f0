"""Named jobs over the warehouse tables. Each takes ``(spark, base)`` where ``base`` is the folder
holding the tables as ``<name>.parquet`` and returns a DataFrame; SQL constants beside a job state
the same result in plain SQL over views named after the tables, for testing.
"""
