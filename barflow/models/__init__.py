"""Models fitted to stored bars. Only their small parameter sets are collected to the driver."""
