"""Jobs: each function reads the tables under a data folder and returns the
DataFrame a data team would look at or store."""
