"""Cleaning, profiling, reporting and machine learning jobs for music chart entries."""
