"""Reading the raw tables and writing the storage layers."""
