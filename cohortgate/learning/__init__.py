"""Models for risk ranking, record linkage and missing value imputation."""
