"""Pipelines: shared definitions, templates, job arguments, batch steps and backfills."""
