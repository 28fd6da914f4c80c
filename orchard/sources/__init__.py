"""Reading and writing data: stored tables (`tables`), files and catalog
tables (`files`), JDBC (`jdbc`), serving-store shapes (`serving`) and a
Python data source for ragged records (`custom`)."""
