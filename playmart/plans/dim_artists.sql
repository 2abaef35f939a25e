SELECT id, name, location, latitude, longitude FROM artists
