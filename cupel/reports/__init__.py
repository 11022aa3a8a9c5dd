"""Business reports over the star schema and the cleaned sales lines."""
