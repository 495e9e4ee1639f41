"""The warehouse layer: cleaned feeds, the star schema and the reports built on it."""
