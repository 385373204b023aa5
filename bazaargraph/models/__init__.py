"""Models trained on the events and the graph. Training and scoring both run on Spark."""
