"""Ratings analytics and recommendations as Spark DataFrame jobs.

The package reads a movie catalogue, a rating log, a stored factor model,
rating-form submissions and a request log, and answers the questions a
movie-rating service asks of them: titles, histories, predictions, top-k
recommendations, ingestion of new ratings and refits of the model. Every
function takes and returns DataFrames over whole tables; no job loops over
collected rows on the driver.

Sub-packages:

* ``sources``   -- reading raw tables, typed ingest, CSV scans, versioned storage
* ``functions`` -- column expressions (text parsing, scoring, JSON bodies)
* ``operators`` -- DataFrame transformations, one concern per module
* ``plans``     -- whole jobs that chain operators and storage
* ``streaming`` -- Structured Streaming jobs over the form and request logs
"""

__version__ = "0.1.0"
