"""Writers for catalog tables and text files."""
