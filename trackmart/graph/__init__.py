"""Artist collaboration graph: vertices are artists, keyed by name, and edges connect artists who share a track."""
