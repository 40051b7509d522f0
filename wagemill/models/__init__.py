"""Feature engineering, label encoding, training, scoring and evaluation for salary models."""
