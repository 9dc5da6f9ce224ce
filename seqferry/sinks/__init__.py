"""Writers for tables and explicitly named files. All are safe to retry and to rerun."""
