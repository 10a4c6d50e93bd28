"""Reading raw extracts and publishing results as catalog tables and file copies."""
