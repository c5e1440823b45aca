"""roadpulse: road-sensor analytics on Spark DataFrames and Structured Streaming.

Batch jobs clean historical sensor readings and report average traffic volume by
hour of day and by weather condition, with the busiest and quietest of each.
Streaming jobs validate a live sensor feed, raise congestion alerts, keep a
restart-safe running average and total the volume per weather condition over a
sliding 30-second window.

Subpackages:

- ``functions``: column expressions (trimming, field cutting, integer parsing).
- ``sources``: table schemas, raw text scans and report files.
- ``operators``: DataFrame-to-DataFrame building blocks for history, feed and monitor data.
- ``plans``: whole jobs that read the tables of a folder and return a result.
- ``streaming``: Structured Streaming versions of the feed and monitor jobs.
"""

__version__ = "0.1.0"
