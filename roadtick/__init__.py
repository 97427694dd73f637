"""Road-traffic telemetry on Spark: publish vehicle positions, ingest them and analyse the stored data."""

__version__ = "0.1.0"
