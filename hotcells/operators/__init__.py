"""Reusable DataFrame transformations for cubes, scoring, ranking, joins and graphs."""
