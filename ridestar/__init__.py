"""ridestar: a ride-hailing warehouse built on Spark.

Trips and ride ratings are loaded from operational tables, landed CSV files
or file streams, cleaned through bronze and silver layers, and published as
a gold star schema (customer, driver, date, location and payment dimensions
with trip and rating facts).  Around that core sit data-quality reports,
dashboard metrics, storage events, run-status messages and table audits.

Everything is expressed with the DataFrame, Spark SQL and Structured
Streaming APIs so that Catalyst plans it and the work scales out with the
cluster.
"""

__version__ = "0.1.0"
