"""Pipelines composed from operators: dormant accounts and notice runs."""
