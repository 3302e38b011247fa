SELECT time_s, xway, n_vehicles, '[ ' || array_to_string(vids, ' - ') || ' ]' AS vids
FROM speeder_lists
