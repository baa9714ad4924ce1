"""Ready-to-run jobs: each takes a Spark session and the folder holding the landed tables,
reads what it needs with declared schemas, and returns the result DataFrame."""
