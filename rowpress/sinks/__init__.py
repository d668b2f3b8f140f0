"""Write documents as ordered part files, a single file, or one file per group."""
