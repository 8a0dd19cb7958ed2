"""The four fraud detection rules and the report built from their hits."""
