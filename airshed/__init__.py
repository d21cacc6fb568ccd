"""Air-quality warehouse jobs on Spark: ingest, clean, upsert and report."""

from airshed.schemas import AQI, POLLUTANTS

__all__ = ["AQI", "POLLUTANTS"]
__version__ = "0.1.0"
