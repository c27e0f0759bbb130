"""Sources: turn stored lines, files and archives into typed DataFrames."""
