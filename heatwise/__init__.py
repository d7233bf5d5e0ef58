"""Heatwise: Spark jobs that predict and audit the end temperature of converter heats."""

from heatwise.config import FeatureSet, Plant

__all__ = ["FeatureSet", "Plant"]
