"""The results job: transforms landed result pages into one typed row and one CSV line per runner."""
