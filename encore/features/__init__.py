"""Feature engineering: transform raw patron records into one feature row per account."""
