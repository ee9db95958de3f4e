"""Pipelines composed from sources and operators: extraction, merges, replays, reports."""
