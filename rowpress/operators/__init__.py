"""DataFrame operations that prepare records for export or inspect them beforehand."""
