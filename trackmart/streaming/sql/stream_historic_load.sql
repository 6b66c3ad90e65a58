SELECT * FROM {{ historic_load }}
