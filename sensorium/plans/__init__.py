"""Named jobs: each reads a sensor data folder and returns a result DataFrame."""
