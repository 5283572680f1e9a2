"""Projections, estimates and machine learning models."""
