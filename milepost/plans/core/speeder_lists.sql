SELECT * FROM speeder_lists
