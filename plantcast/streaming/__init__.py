"""Incremental maintenance of the readings and daily tables from landing batches."""
