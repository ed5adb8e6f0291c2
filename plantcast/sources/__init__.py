"""Readers, the vendor fetch, and the stores the jobs write."""
