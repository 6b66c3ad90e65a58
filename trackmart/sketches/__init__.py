"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every value."""
