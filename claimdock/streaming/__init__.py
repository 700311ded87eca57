"""Structured Streaming queries for the loader and its reports.

Each query stores its checkpoint next to its output tables, so they are retained or lost together.
"""
