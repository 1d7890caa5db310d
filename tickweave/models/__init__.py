"""Models fitted on Spark. Forecasting models are trained on data before a time cutoff and tested on data after it."""
