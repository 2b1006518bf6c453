"""Pickup analyses built by composing the operators.

Each analysis takes typed points or a prebuilt cube and returns a DataFrame. None handle file paths.
"""
