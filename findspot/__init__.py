"""Spark jobs for large catalogues of dated, geolocated specimens."""

__version__ = "0.1.0"
