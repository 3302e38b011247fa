SELECT a.*, v.vid IS NOT NULL AS registered, plate, fleet_id
FROM stretch_averages a LEFT JOIN vehicles v ON v.vid = a.vid WHERE avg_speed > 60
