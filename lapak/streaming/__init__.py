"""Continuous loading of export rows and the monthly dashboard kept current."""
