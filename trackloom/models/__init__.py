"""Spark ML models that impute missing values in the extracted data and prioritize future crawls."""
