"""PySpark bronze, silver and gold layers for a catalog of titles and their ratings."""

__version__ = "0.1.0"
