"""Read-only DataFrame transformations for fraud analysts and warehouse operators."""
