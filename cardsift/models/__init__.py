"""Fraud model training, selection and release. All data splits are time-based, never random."""
