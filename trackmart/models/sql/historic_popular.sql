SELECT track_name, track_uri, popularity FROM historic_tracks WHERE popularity > 50
