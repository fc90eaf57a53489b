"""roadflow: road traffic and NOx emission analytics on Spark.

Converts and projects coordinates, matches traffic cameras to roads, cleans
and joins hourly traffic tables, trains Spark ML models that estimate traffic
and vehicle mix on roads without cameras, and allocates road emissions to grid
cells, districts and named roads.  Every job is a DataFrame-to-DataFrame
function that runs on the executors.
"""

__version__ = "0.1.0"
