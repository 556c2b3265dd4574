"""Field sensors: alerts, live monitors, time series and models."""
