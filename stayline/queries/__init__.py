"""Built-in queries. Each takes a SparkSession and an input folder and returns a DataFrame.

Queries use the default settings and the dates in ``common``. Any tables they write go to a
session-scoped scratch directory; to persist them, call the job in ``stayline.plans`` directly.
"""
