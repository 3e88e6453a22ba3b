"""Column-level helpers: exact rounding, date parsing and business labels."""
