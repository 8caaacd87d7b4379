"""The ten standard reports, the dashboard's datasets and the catalogue listings."""
