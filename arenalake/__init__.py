"""A Bronze / Silver / Gold data lake for game match events, built on PySpark."""
