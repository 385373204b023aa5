"""Marketplace event analytics on Spark: live counts, a user-product-seller graph and reports."""

__version__ = "0.1.0"
