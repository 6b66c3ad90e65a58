"""Entity resolution and similarity matching for recordings, labels, artist names, genre profiles and playlists."""
