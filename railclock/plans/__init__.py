"""Batch jobs that move data from downloads through the lake, staging and core layers to the marts."""
