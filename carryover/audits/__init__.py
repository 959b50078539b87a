"""Pre- and post-load audits of input data quality and the effects of the load."""
