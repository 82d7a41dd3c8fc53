"""roadstats: road-traffic analytics on Spark.

Feed readings are validated, normalised and landed by date, hour and region;
events roll up into hourly speed, volume and congestion figures per road; a set
of reports, data-quality checks, maintenance jobs, streaming jobs and a GeoJSON
map export run on top. Every job is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
