SELECT track_name, track_uri, popularity FROM live_tracks WHERE popularity > 50
