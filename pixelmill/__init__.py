"""pixelmill: Spark jobs that prepare image training data and measure generative image models.

The library is a set of plain functions. Column helpers live in ``functions``, DataFrame
operators in ``operators``, table and file readers and writers in ``sources``, end-to-end jobs
in ``plans`` and incremental jobs in ``streaming``. Every job in ``plans`` and ``streaming``
takes a SparkSession and the folder holding the input tables and returns a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
