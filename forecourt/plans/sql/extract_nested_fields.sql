SELECT record_id, code, location, location.latitude, location.longitude FROM station_records
