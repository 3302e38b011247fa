SELECT * EXCLUDE (vids) FROM speeder_lists
