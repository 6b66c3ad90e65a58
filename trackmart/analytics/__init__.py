"""Charts, trends and profiles. Unlike the warehouse models, most count distinct tracks rather than additions."""
