SELECT * EXCLUDE (location, isadblueavailable),
    location.latitude AS location_latitude, location.longitude AS location_longitude, isadblueavailable
FROM station_records
