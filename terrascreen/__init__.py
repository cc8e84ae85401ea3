"""terrascreen: land-parcel screening as Spark DataFrame jobs.

The package turns county parcel layers, a transmission-line layer, elevation
rasters and CRM import rows into screening results: parcels near lines with
voltage and distance, slope rasters and polygons, and CRM-ready payloads.
Every job is a plain function over DataFrames, so many counties run at once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
