"""Where the data comes from: feed line tables, archives and loose files."""
