"""Shop and ticketing reports, and derived values, as functions of DataFrames."""
