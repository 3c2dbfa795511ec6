"""Composed batch plans: whole jobs from the lake's tables to a published model."""
