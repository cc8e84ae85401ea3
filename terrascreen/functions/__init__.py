"""Plain functions over Columns: text rules, WKT, projection, planar math."""
