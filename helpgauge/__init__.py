"""Use Spark to measure whether reading a help article kept a user from filing an issue."""

from helpgauge.rules import Rules

__all__ = ["Rules"]
