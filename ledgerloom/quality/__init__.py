"""Feed validation, declarative data quality checks on the mart, and reports on data lost during cleaning."""
