"""contrail: a Spark-native loader and reporting engine for a flight-operations star schema.

Flight records arrive from a landing feed of CSV lines and from an operational
database; weather readings arrive as stored forecast-service replies.  The
library cleans them, maintains five dimensions with stable surrogate keys,
appends only new facts (so loads are safe to re-run), checks integrity, and
reports on punctuality and passenger volume.  Everything is expressed as
DataFrame operations so Catalyst plans it and the cluster executes it.
"""

__version__ = "0.1.0"
