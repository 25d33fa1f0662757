"""Weather observation pipeline: raw JSON (Bronze), validated rows (Silver) and analytical tables (Gold)."""
