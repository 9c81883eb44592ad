"""Reading and writing the warehouse's tables: path layers, catalog tables,
relational sources and landed CSV files."""
