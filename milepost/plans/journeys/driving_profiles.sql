SELECT * FROM driving_profiles
