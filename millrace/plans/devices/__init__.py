"""Device master data and enrichment of readings: thresholds, sites and shared hardware."""
