"""Input sources: table directories, account service responses and the live catalog."""
