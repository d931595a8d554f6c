"""Reports on punctuality, stations, movement, the network and data quality."""
