-- Is the geometry point the geolocation pair in reverse order?
SELECT recordid, fields.geolocation[1] AS lat, fields.geolocation[2] AS lon,
       coalesce(geometry.coordinates = [fields.geolocation[2], fields.geolocation[1]]
                AND NOT coalesce(geometry.coordinates = [fields.geolocation[1], fields.geolocation[2]], false), false) AS swapped
FROM premises_nested WHERE geometry IS NOT NULL AND len(fields.geolocation) = 2
