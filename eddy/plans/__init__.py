"""End-to-end jobs over the project's tables; each takes (spark, folder)."""
