"""Whole jobs and the query entry points that run them over a folder of raw tables."""
