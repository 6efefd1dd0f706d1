"""The star schema: staging, dimensions, facts and the reporting views over them."""
