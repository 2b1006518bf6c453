"""Demand models trained on pickup data."""
