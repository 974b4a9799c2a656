"""Tillhouse: a storefront event warehouse on Spark."""
