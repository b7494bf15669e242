"""The warehouse models: bronze copies, cleaned silver tables, a gold star schema and the mart."""
