"""Column expressions shared by the operators."""

from tastemap.functions import hashing, text, thresholds

__all__ = ["hashing", "text", "thresholds"]
