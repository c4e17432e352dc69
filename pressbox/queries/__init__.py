"""Built-in jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables and is never modified. A query that needs to write data uses a
new scratch directory and returns the result read back from it. To keep the files, call the
corresponding job in ``pressbox.plans`` with your own output directory.

The ``sql`` directory contains plain SQL equivalents of most queries.
"""
