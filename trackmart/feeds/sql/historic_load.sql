SELECT DISTINCT
    trim(f[2], ' ') AS track_name, track_number, popularity, duration_min,
    trim(f[4], ' ') AS artist_names, trim(f[3], ' ') AS artist_uri, trim(f[16], ' ') AS artist_genres,
    release_date, disk_number, explicit,
    trim(f[1], ' ') AS track_uri, trim(f[5], ' ') AS album_uri, trim(f[6], ' ') AS album_name,
    trim(f[17], ' ') AS label, trim(f[13], ' ') AS isrc, trim(f[18], ' ') AS copyrights,
    trim(f[14], ' ') AS added_by, added_at
FROM {{ export_records }}
