"""Statistical and machine learning models for estimation and prediction."""
