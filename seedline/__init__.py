"""Rating imports, win models and knockout bracket forecasts on Apache Spark.

Package layers, from lowest to highest:

* ``functions``: column expressions.
* ``sources``: I/O for input tables, page and CSV text, output tables and databases.
* ``operators``: DataFrame transformations.
* ``streaming``: incremental versions of the same transformations.
* ``plans``: runnable jobs, each taking a SparkSession and an input table directory.
"""

__version__ = "0.1.0"
