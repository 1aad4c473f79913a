"""Load plans: from raw extracts and delivered files to a published warehouse."""
