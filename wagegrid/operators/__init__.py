"""DataFrame -> DataFrame building blocks. Each takes column names as arguments, so it
works on any table, and is written with built-in DataFrame operations only."""
