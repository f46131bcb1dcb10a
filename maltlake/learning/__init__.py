"""Spark ML models that help clean the directory data."""
