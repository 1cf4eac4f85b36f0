"""Reading and writing tables, landed JSON records and saved HTML pages."""
