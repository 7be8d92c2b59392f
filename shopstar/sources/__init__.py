"""Sources: staged tables, CSV files and landed product feed responses."""
