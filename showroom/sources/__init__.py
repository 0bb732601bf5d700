"""Raw feed readers with declared schemas and the lakehouse table store."""
