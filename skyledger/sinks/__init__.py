"""Writers for staged CSV, published tables and tables that are updated in place."""
