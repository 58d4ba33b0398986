"""Visitor and customer models, trained with Spark MLlib."""
