"""End-to-end jobs and reports. Each report function takes a session and the folder
holding the tables (``<name>.parquet``) and returns a lazy DataFrame."""
