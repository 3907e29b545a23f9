"""Training and scoring of the linear, seasonal ARIMA and recurrent price models."""
