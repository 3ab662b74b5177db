"""Named jobs: each reads the input tables from a folder and runs one query end to end."""
