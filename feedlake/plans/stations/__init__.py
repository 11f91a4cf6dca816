"""Reports and models on bike-share stations, computed from their readings."""
