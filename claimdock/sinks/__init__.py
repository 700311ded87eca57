"""Atomic writers. Each publishes all of its output or none of it."""
