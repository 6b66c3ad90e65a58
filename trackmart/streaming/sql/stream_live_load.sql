SELECT * FROM {{ live_load }}
