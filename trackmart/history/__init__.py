"""Master records, dimensions and history tables that retain data lost in the live table's hourly overwrite."""
