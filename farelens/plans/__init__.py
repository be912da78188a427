"""Named jobs over a data folder.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that land tables write them below the
shared workspace folder (see ``farelens.workspace``) and return what they wrote.
Constants ending in ``_SQL`` state the same result in plain SQL over views named
after the tables; the test suite runs them on DuckDB and compares.
"""
