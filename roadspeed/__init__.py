"""Road-traffic speed analytics on Apache Spark.

Flattens traffic-flow snapshots into typed speed readings, attaches road-segment
coordinates, exchanges readings as compact binary log records, and computes the mean
speed of each road segment over event-time windows, in batch and in Structured
Streaming. Results are published as geo-tagged speed documents that can be filtered
by time or area and rolled up into geohash map tiles.
"""

__version__ = "0.1.0"
