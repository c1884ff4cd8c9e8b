"""Named study queries.  Each takes (spark, location) and returns a lazy DataFrame."""
