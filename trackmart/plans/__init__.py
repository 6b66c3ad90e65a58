"""Multi-table pipelines: model builds, refreshes and incremental updates."""
