"""quakelens: earthquake-catalogue analytics on Apache Spark.

Ingests a feed of revised seismic events, keeps the current state of each
event, loads and checks a world gazetteer, enriches every event with its
nearest place, the distance to it and its country, and offers catalogue
metrics, recent-event lookups and data-quality checks, all as DataFrame jobs.
"""

__version__ = "0.1.0"
