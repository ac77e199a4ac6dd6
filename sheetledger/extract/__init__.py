"""Extract typed tables from the cells of any number of modification and rate-sheet workbooks."""
