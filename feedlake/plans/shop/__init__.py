"""Joins and aggregations on a shop's orders and users."""
