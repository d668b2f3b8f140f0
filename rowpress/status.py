"""Status values used in reports on rows, files and exports."""

# The row passed validation.
OK = "ok"

# Row change types between two snapshots.
ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"

# File write outcomes. A file with no remaining rows is also reported as REMOVED.
WRITTEN = "written"
REWRITTEN = "rewritten"
KEPT = "kept"

# No file was written: the strict charset cannot encode the text (FAILED), or the options are invalid (INVALID).
FAILED = "failed"
INVALID = "invalid"
