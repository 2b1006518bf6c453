"""Readers and writers for trip files, text reports and tables persisted between job runs."""
